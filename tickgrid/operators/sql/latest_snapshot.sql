SELECT min(snapshot_date) OVER (PARTITION BY uuid) AS first_date, snapshot_date AS last_date, * EXCLUDE (snapshot_date)
FROM ({{operators/listings}})
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY uuid)
