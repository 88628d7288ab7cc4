WITH prices AS ({{operators/slot_rows}}), spreads AS (
    SELECT local_day, 'e5-e10' AS fuel_pair, e5 - e10 AS spread FROM prices WHERE e5 > 0 AND e10 > 0
    UNION ALL
    SELECT local_day, 'e10-diesel', e10 - diesel FROM prices WHERE e10 > 0 AND diesel > 0
)
SELECT local_day, fuel_pair, count(*) AS n_rows, count(*) FILTER (spread < 0) AS n_inverted, avg(spread) AS mean_spread,
    quantile_cont(spread, 0.05) AS p05_spread, median(spread) AS median_spread,
    quantile_cont(spread, 0.95) AS p95_spread
FROM spreads GROUP BY ALL
