SELECT station_uuid, fuel, to_timestamp(floor(epoch(tick_time) / 1800) * 1800) AS slot_start,
    count(*) AS n_prices, avg(price) AS mean_price, min(price) AS low_price, max(price) AS high_price,
    arg_max(price, (tick_time, tick_id)) AS last_price
FROM ({{operators/tick_prices}}) WHERE price > 0 AND file_day - local_day <= 2 GROUP BY ALL
