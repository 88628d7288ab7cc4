WITH texts AS (
    SELECT file_day AS snapshot_date, line_no,
        fields[list_position(header, 'uuid')] AS uuid,
        fields[list_position(header, 'name')] AS station_name,
        fields[list_position(header, 'brand')] AS brand,
        fields[list_position(header, 'street')] AS street,
        fields[list_position(header, 'house_number')] AS house_number,
        fields[list_position(header, 'post_code')] AS post_code,
        fields[list_position(header, 'city')] AS city,
        fields[list_position(header, 'latitude')] AS latitude,
        fields[list_position(header, 'longitude')] AS longitude
    FROM ({{sources/feed_records}}) WHERE kind = 'stations' AND len(fields) = len(header)
)
SELECT * REPLACE (try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude)
FROM texts
WHERE uuid IS NOT NULL AND regexp_full_match(coalesce(COLUMNS(['latitude', 'longitude']), '0'), '-?(\d+\.?\d*|\.\d+)')
