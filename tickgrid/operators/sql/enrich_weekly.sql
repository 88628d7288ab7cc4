SELECT w.*, latitude, longitude, coalesce(brand, station_name) AS display_name
FROM stored_weekly w LEFT JOIN stored_stations USING (short_id)
