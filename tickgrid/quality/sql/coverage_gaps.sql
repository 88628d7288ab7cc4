WITH covered AS (SELECT DISTINCT short_id, day_hours::DATE AS local_day FROM stored_prices), considered AS (
    SELECT short_id,
        unnest(generate_series(min(local_day), (SELECT max(local_day) FROM covered), INTERVAL 1 DAY))::DATE AS local_day
    FROM covered GROUP BY short_id
), uncovered AS (
    SELECT *, local_day - row_number() OVER (PARTITION BY short_id ORDER BY local_day)::INT AS run
    FROM considered ANTI JOIN covered USING (short_id, local_day)
)
SELECT short_id, min(local_day) AS gap_start, max(local_day) AS gap_end, count(*)::INT AS gap_days,
    max(local_day) = (SELECT max(local_day) FROM covered) AS ongoing
FROM uncovered GROUP BY short_id, run
