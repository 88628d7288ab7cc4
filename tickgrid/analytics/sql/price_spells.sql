WITH instants AS (
    SELECT station_uuid, fuel, tick_time, arg_max(price, tick_id) AS price FROM ({{operators/tick_prices}}) GROUP BY ALL
), starts AS (
    SELECT * FROM instants
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY station_uuid, fuel ORDER BY tick_time)
)
SELECT station_uuid, fuel, tick_time AS valid_from,
    lead(tick_time) OVER (PARTITION BY station_uuid, fuel ORDER BY tick_time) AS valid_to, price
FROM starts
