WITH means AS (
    SELECT short_id, day_hours, fuel, avg(price) AS mean
    FROM ({{operators/keyed_ticks}}) UNPIVOT INCLUDE NULLS (price FOR fuel IN (e5, e10, diesel))
    JOIN stored_stations ON station_uuid = uuid GROUP BY ALL
), compared AS (
    SELECT *, (price IS NULL) <> (mean IS NULL) OR abs(price - mean) > 0.001 + 0.00001 * abs(mean) AS disagrees
    FROM ({{operators/slot_rows}}) UNPIVOT INCLUDE NULLS (price FOR fuel IN (e5, e10, diesel))
    JOIN means USING (short_id, day_hours, fuel)
)
SELECT short_id, local_day, fuel, count(*) AS n_compared, count(*) FILTER (disagrees) AS n_mismatched,
    min(day_hours) FILTER (disagrees) AS first_mismatch
FROM compared GROUP BY ALL
