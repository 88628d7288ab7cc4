SELECT short_id, fuel, (hour(day_hours) * 60 + minute(day_hours))::INT AS minute_of_day,
    count(*) AS n_prices, avg(price) AS mean_price, avg(price / day_mean) AS price_index
FROM ({{operators/slot_prices}}) JOIN ({{operators/day_means}}) USING (short_id, fuel, local_day)
GROUP BY ALL
