WITH accepted AS (
    SELECT * FROM ({{operators/tick_prices}}) WHERE price > 0
    QUALIFY tick_time = max(tick_time) OVER (PARTITION BY station_uuid, fuel ORDER BY file_day, tick_id)
)
SELECT tick_id, fuel, station_uuid,
    lag(price) OVER (PARTITION BY station_uuid, fuel ORDER BY file_day, tick_id) AS old_price, price AS new_price,
    (round(new_price * 1000) - round(old_price * 1000))::BIGINT AS change_mills
FROM accepted QUALIFY abs(change_mills) >= 50
