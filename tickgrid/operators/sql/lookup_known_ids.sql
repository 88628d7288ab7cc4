SELECT uuid, listed.last_date, short_id
FROM ({{operators/latest_snapshot}}) listed LEFT JOIN stored_stations USING (uuid)
