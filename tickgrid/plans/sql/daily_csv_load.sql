WITH complete AS (
    SELECT file_day FROM ({{sources/proper_files}}) GROUP BY file_day HAVING count(*) = 2
), ids AS (
    SELECT uuid, row_number() OVER (ORDER BY uuid) - 1 AS station
    FROM ({{sources/scan_station_csv}}) WHERE snapshot_date IN (FROM complete) GROUP BY uuid
), ticks AS (
    SELECT *, 0 AS batch, (file_day, line_no) AS tick_id,
        time_bucket(INTERVAL 30 MINUTE, timezone('Europe/Berlin', tick_time)) AS day_hours,
        day_hours::DATE AS local_day
    FROM ({{sources/scan_price_csv}}) JOIN ids ON station_uuid = uuid
    WHERE file_day IN (FROM complete)
)
SELECT * RENAME (station AS short_id) FROM ({{operators/regular_prices}})
