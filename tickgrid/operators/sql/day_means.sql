SELECT short_id, fuel, local_day, avg(price) AS day_mean FROM ({{operators/slot_prices}}) GROUP BY ALL
