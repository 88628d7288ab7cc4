SELECT * FROM stored_stations SEMI JOIN ({{operators/trailing_window}}) USING (short_id)
