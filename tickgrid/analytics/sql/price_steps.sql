-- Each positive price less the station's positive price before it.
SELECT *, price - lag(price) OVER (PARTITION BY station_uuid, fuel ORDER BY tick_time, tick_id) AS step
FROM ({{operators/tick_prices}}) WHERE price > 0
