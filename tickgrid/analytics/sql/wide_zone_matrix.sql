WITH cells AS (
    SELECT day_hours, fuel || '_' || zone AS column_name, CASE WHEN price > 0 THEN price END AS price
    FROM ({{operators/slot_rows}}) UNPIVOT INCLUDE NULLS (price FOR fuel IN (e5, e10, diesel))
    JOIN ({{operators/postal_stations}}) USING (short_id)
    WHERE day_hours >= (SELECT max(day_hours) FROM stored_prices) - INTERVAL 365 DAY
)
SELECT * FROM cells PIVOT (avg(price) FOR column_name IN (
    diesel_0, e10_0, e5_0, diesel_1, e10_1, e5_1, diesel_2, e10_2, e5_2, diesel_3, e10_3, e5_3, diesel_4, e10_4, e5_4,
    diesel_5, e10_5, e5_5, diesel_6, e10_6, e5_6, diesel_7, e10_7, e5_7, diesel_8, e10_8, e5_8, diesel_9, e10_9, e5_9
))
