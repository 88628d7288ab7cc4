SELECT station_uuid, day_hours FROM ({{operators/slot_aggregates}}) WHERE is_open AND day_hours::TIME >= TIME '04:00'
