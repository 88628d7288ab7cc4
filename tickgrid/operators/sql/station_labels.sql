SELECT short_id, {{operators/label_columns}} FROM stored_stations
