SELECT tick_id, file_day, tick_time, station_uuid, diesel, e5, e10 FROM ({{operators/keyed_ticks}})
QUALIFY row_number() OVER (PARTITION BY station_uuid, tick_time, diesel, e5, e10 ORDER BY file_day, tick_id) = 1
