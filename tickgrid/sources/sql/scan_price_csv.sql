WITH texts AS (
    SELECT file_day, line_no, fields[list_position(header, 'date')] AS stamp,
        fields[list_position(header, 'station_uuid')] AS station_uuid,
        fields[list_position(header, 'diesel')] AS diesel,
        fields[list_position(header, 'e5')] AS e5,
        fields[list_position(header, 'e10')] AS e10
    FROM ({{sources/feed_records}}) WHERE kind = 'prices' AND len(fields) = len(header)
)
SELECT file_day, line_no, try_cast(stamp AS TIMESTAMPTZ) AS tick_time, station_uuid,
    try_cast(diesel AS DOUBLE) AS diesel, try_cast(e5 AS DOUBLE) AS e5, try_cast(e10 AS DOUBLE) AS e10
FROM texts
WHERE station_uuid IS NOT NULL AND tick_time IS NOT NULL
    AND regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d')
    AND regexp_full_match(coalesce(COLUMNS(['diesel', 'e5', 'e10']), '0'), '-?(\d+\.?\d*|\.\d+)')
