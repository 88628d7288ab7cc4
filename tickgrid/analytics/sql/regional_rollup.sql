WITH levels AS (
    SELECT unnest(['country', 'zone', 'area']) AS region_level,
        coalesce(unnest(['all', zone, area]), 'unknown') AS region,
        fuel, week_total, price
    FROM ({{operators/week_prices}}) LEFT JOIN ({{operators/postal_stations}}) USING (short_id)
)
SELECT region_level, region, fuel, week_total, count(*) AS n_stations, avg(price) AS mean_price,
    quantile_cont(price, 0.05) AS p05, median(price) AS p50, quantile_cont(price, 0.95) AS p95
FROM levels GROUP BY ALL
