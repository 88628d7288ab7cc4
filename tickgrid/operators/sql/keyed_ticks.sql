-- The ticks that have a time and a station.
SELECT * FROM ({{operators/local_ticks}}) WHERE tick_time IS NOT NULL AND station_uuid IS NOT NULL
