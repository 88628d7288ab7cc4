-- The lowest positive price per station, fuel and slot.
SELECT short_id, fuel, day_hours, local_day, min(price) AS price FROM ({{operators/slot_prices}}) GROUP BY ALL
