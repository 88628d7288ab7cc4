SELECT station_uuid, day_hours::DATE AS local_day, min(day_hours) AS open_at, max(day_hours) AS close_at,
    count(*)::INT AS open_slots, (date_diff('minute', open_at, close_at) // 30 + 1)::INT AS span_slots
FROM ({{operators/slot_aggregates}})
WHERE is_open AND hour(day_hours) >= 4
GROUP BY station_uuid, local_day
