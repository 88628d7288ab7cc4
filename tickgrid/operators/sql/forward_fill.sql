SELECT station_uuid, day_hours, last(e5_last IGNORE NULLS) OVER so_far AS e5,
    last(e10_last IGNORE NULLS) OVER so_far AS e10, last(diesel_last IGNORE NULLS) OVER so_far AS diesel
FROM ({{operators/slot_aggregates}})
WINDOW so_far AS (PARTITION BY station_uuid ORDER BY day_hours)
