WITH windowed AS (
    SELECT area, fuel, short_id, price,
        to_timestamp((floor(epoch(tick_time) / 3600) - unnest([0, 1])) * 3600) AS window_start
    FROM ({{operators/tick_prices}}) JOIN ({{operators/postal_stations}}) ON station_uuid = uuid WHERE price > 0
)
SELECT area, fuel, window_start, count(*) AS n_prices, avg(price) AS mean_price, min(price) AS min_price,
    arg_min(short_id, (price, short_id)) AS cheapest_short_id
FROM windowed GROUP BY ALL
