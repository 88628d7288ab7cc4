WITH pauses AS (
    SELECT *, epoch(tick_time) - lag(epoch(tick_time)) OVER (PARTITION BY station_uuid ORDER BY tick_time) AS pause
    FROM ({{operators/keyed_ticks}})
), numbered AS (
    SELECT *, count(*) FILTER (pause > 3 * 3600) OVER (PARTITION BY station_uuid ORDER BY tick_time) AS session_no
    FROM pauses
)
SELECT station_uuid, min(tick_time) AS first_tick, max(tick_time) AS last_tick, count(*) AS n_ticks
FROM numbered GROUP BY station_uuid, session_no
