WITH days AS (
    SELECT fuel, local_day, count(*) AS n_stations, avg(day_mean) AS mean_price, median(day_mean) AS median_price
    FROM ({{operators/day_means}}) GROUP BY ALL
)
SELECT *,
    avg(mean_price) OVER (PARTITION BY fuel ORDER BY local_day RANGE INTERVAL 6 DAY PRECEDING) AS mean_7d,
    avg(mean_price) OVER (PARTITION BY fuel ORDER BY local_day RANGE INTERVAL 27 DAY PRECEDING) AS mean_28d
FROM days
