WITH slots AS ({{operators/slot_aggregates}}), grid AS (
    SELECT station_uuid, unnest((
        SELECT range(min(day_hours)::DATE::TIMESTAMP, (max(day_hours)::DATE + 1)::TIMESTAMP, INTERVAL 30 MINUTE)
        FROM slots
    )) AS day_hours
    FROM (SELECT DISTINCT station_uuid FROM slots)
)
SELECT station_uuid, day_hours, n_ticks IS NOT NULL AS observed,
    coalesce(e5_mean, last(e5_last IGNORE NULLS) OVER earlier, first(e5_last IGNORE NULLS) OVER later) AS e5,
    coalesce(e10_mean, last(e10_last IGNORE NULLS) OVER earlier, first(e10_last IGNORE NULLS) OVER later) AS e10,
    coalesce(diesel_mean, last(diesel_last IGNORE NULLS) OVER earlier, first(diesel_last IGNORE NULLS) OVER later)
        AS diesel
FROM grid LEFT JOIN slots USING (station_uuid, day_hours)
WINDOW earlier AS (PARTITION BY station_uuid ORDER BY day_hours ROWS UNBOUNDED PRECEDING),
    later AS (PARTITION BY station_uuid ORDER BY day_hours ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
