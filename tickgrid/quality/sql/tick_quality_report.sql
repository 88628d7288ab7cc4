WITH ticks AS (
    SELECT *, tick_time IS NOT NULL AND station_uuid IS NOT NULL AS is_keyed,
        row_number() OVER (PARTITION BY station_uuid, tick_time, e5, e10, diesel ORDER BY file_day, tick_id) AS copy_no
    FROM ({{operators/local_ticks}})
)
SELECT file_day, count(*) AS n_ticks, count(DISTINCT station_uuid) AS n_stations,
    count(*) FILTER (NOT is_keyed) AS n_unkeyed,
    count(*) FILTER (local_day < file_day) AS n_late,
    greatest(max(file_day - local_day), 0)::INT AS max_days_late,
    count(*) FILTER (is_keyed AND copy_no > 1) AS n_resent,
    count(*) FILTER (e5 IS NULL OR e10 IS NULL OR diesel IS NULL) AS n_missing_price,
    count(*) FILTER (e5 <= 0 OR e10 <= 0 OR diesel <= 0) AS n_non_positive
FROM ticks GROUP BY file_day
