SELECT * FROM stored_weekly LEFT JOIN stored_stations USING (short_id)
