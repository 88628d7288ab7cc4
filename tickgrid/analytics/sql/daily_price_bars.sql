SELECT station_uuid, fuel, local_day, first(price ORDER BY tick_time, tick_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price, last(price ORDER BY tick_time, tick_id) AS close_price,
    count(*) AS n_prices, lag(close_price) OVER (PARTITION BY station_uuid, fuel ORDER BY local_day) AS previous_close
FROM ({{operators/tick_prices}}) WHERE price > 0 GROUP BY station_uuid, fuel, local_day
