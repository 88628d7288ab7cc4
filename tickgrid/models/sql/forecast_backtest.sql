WITH series AS ({{operators/slot_series}}), predictions AS (
    SELECT s.short_id, s.fuel, s.day_hours, s.local_day, s.price,
        avg(past.price) FILTER (s.local_day - past.local_day = 1) AS yesterday,
        avg(past.price) FILTER (s.local_day - past.local_day = 7) AS last_week,
        avg(past.price) AS mean_7d
    FROM series s
    JOIN series past ON past.short_id = s.short_id AND past.fuel = s.fuel AND past.day_hours::TIME = s.day_hours::TIME
        AND s.local_day - past.local_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT local_day, fuel, method, count(*) AS n_predictions, avg(abs(price - predicted)) AS mae,
    sqrt(avg(pow(price - predicted, 2))) AS rmse
FROM predictions UNPIVOT (predicted FOR method IN (yesterday, last_week, mean_7d)) GROUP BY ALL
