SELECT tick_id, short_id, tick_time, e5, e10, diesel FROM price_ticks JOIN stored_stations ON station_uuid = uuid
