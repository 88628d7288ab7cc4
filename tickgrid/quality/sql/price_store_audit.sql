WITH slots AS (
    SELECT short_id, local_day, day_hours, count(*) AS copies, count(DISTINCT (e5, e10, diesel)) AS variants,
        date_diff('minute', lag(day_hours) OVER (PARTITION BY short_id, local_day ORDER BY day_hours), day_hours)
            // 30 - 1 AS hole,
        short_id NOT IN (SELECT short_id FROM stored_stations) AS is_orphan
    FROM ({{operators/slot_rows}}) GROUP BY short_id, local_day, day_hours
), days AS (
    SELECT unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS local_day FROM slots
)
SELECT local_day, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(DISTINCT short_id) AS n_stations,
    count(*) FILTER (copies > 1) AS n_repeated_keys, count(*) FILTER (variants > 1) AS n_conflicting_keys,
    coalesce(sum(hole), 0)::BIGINT AS n_holes, coalesce(sum(copies) FILTER (is_orphan), 0)::BIGINT AS n_orphan_rows
FROM days LEFT JOIN slots USING (local_day) GROUP BY local_day
