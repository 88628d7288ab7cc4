SELECT slots.*, local_day
FROM ({{operators/slot_aggregates}}) slots JOIN ({{operators/opening_spans}}) USING (station_uuid)
WHERE day_hours BETWEEN open_at AND close_at AND station_uuid IN (SELECT uuid FROM station_snapshots)
