-- One row per stored row and positive price.
SELECT * FROM ({{operators/slot_rows}}) UNPIVOT (price FOR fuel IN (e5, e10, diesel)) WHERE price > 0
