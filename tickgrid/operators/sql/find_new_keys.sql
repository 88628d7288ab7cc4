SELECT uuid, min(snapshot_date) AS first_date
FROM ({{operators/listings}}) ANTI JOIN stored_stations USING (uuid)
WHERE snapshot_date > ({{plans/last_stored_day}})
GROUP BY uuid
