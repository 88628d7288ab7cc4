-- The gap-filled prices of a relation "ticks" that has the columns station and batch.
-- Gaps are filled within one station and batch.
WITH slots AS (
    SELECT station, batch, local_day, day_hours, avg(e5) AS e5, avg(e10) AS e10, avg(diesel) AS diesel,
        arg_max(ticks.e5, (tick_time, tick_id)) AS e5_last,
        arg_max(ticks.e10, (tick_time, tick_id)) AS e10_last,
        arg_max(ticks.diesel, (tick_time, tick_id)) AS diesel_last
    FROM ticks GROUP BY station, batch, local_day, day_hours
), spans AS (
    SELECT station, batch, min(day_hours) AS open_at, max(day_hours) AS close_at
    FROM slots WHERE hour(day_hours) >= 4 AND (e5 > 0 OR e10 > 0 OR diesel > 0)
    GROUP BY station, batch, local_day HAVING count(*) >= 2
), grid AS (
    SELECT station, batch, unnest(generate_series(open_at, close_at, INTERVAL 30 MINUTE)) AS day_hours FROM spans
)
SELECT day_hours, station,
    coalesce(e5, last(e5_last IGNORE NULLS) OVER earlier, first(e5_last IGNORE NULLS) OVER later)::FLOAT AS e5,
    coalesce(e10, last(e10_last IGNORE NULLS) OVER earlier, first(e10_last IGNORE NULLS) OVER later)::FLOAT AS e10,
    coalesce(diesel, last(diesel_last IGNORE NULLS) OVER earlier, first(diesel_last IGNORE NULLS) OVER later)::FLOAT
        AS diesel
FROM grid LEFT JOIN slots USING (station, batch, day_hours)
WINDOW earlier AS (PARTITION BY station, batch ORDER BY day_hours ROWS UNBOUNDED PRECEDING),
    later AS (PARTITION BY station, batch ORDER BY day_hours ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
