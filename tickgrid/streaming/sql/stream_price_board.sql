SELECT station_uuid, fuel, price, tick_time AS reported_at, tick_id, price > 0 AS on_offer
FROM ({{operators/tick_prices}})
QUALIFY row_number() OVER (PARTITION BY station_uuid, fuel ORDER BY tick_time DESC, tick_id DESC) = 1
