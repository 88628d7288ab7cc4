-- One row per keyed tick and non-null price.
SELECT * FROM ({{operators/keyed_ticks}}) UNPIVOT (price FOR fuel IN (e5, e10, diesel))
