WITH days AS (
    SELECT *, avg(day_mean) OVER one_week AS week_level FROM ({{operators/day_means}})
    WINDOW one_week AS (PARTITION BY short_id, fuel, date_trunc('week', local_day))
    QUALIFY count(*) OVER one_week >= 2
)
SELECT short_id, fuel, isodow(local_day)::INT AS iso_weekday,
    count(*) AS n_days, avg(day_mean) AS mean_price, avg(day_mean / week_level) AS price_index
FROM days GROUP BY ALL
