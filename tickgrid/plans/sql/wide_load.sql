SELECT day_hours, fuel || '_' || short_id AS column_name, avg(price)::FLOAT AS price
FROM ({{operators/slot_rows}}) UNPIVOT (price FOR fuel IN (e5, e10, diesel))
WHERE day_hours >= (SELECT max(day_hours) FROM stored_prices) - INTERVAL 365 DAY
GROUP BY day_hours, column_name
