WITH listed AS (SELECT DISTINCT uuid, 0 AS turn FROM station_snapshots WHERE uuid IS NOT NULL),
numbered AS (
    SELECT row_number() OVER (ORDER BY turn NULLS LAST, uuid) - 1 AS new_id, uuid, short_id
    FROM listed FULL JOIN stored_stations USING (uuid)),
slots AS (SELECT short_id, count(*) AS n, sum(e10) AS total FROM ({{operators/slot_rows}}) GROUP BY ALL),
weeks AS (SELECT short_id, count(*) AS n, sum(e10) FILTER (NOT isnan(e10)) AS total FROM stored_weekly GROUP BY ALL)
SELECT new_id AS short_id, uuid, numbered.short_id AS old_short_id, coalesce(slots.n, 0) AS n_price_rows,
    coalesce(weeks.n, 0) AS n_weekly_rows, slots.total AS price_e10_sum, weeks.total AS weekly_e10_sum
FROM numbered LEFT JOIN slots USING (short_id) LEFT JOIN weeks USING (short_id)
