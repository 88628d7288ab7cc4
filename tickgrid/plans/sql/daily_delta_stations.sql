WITH newest AS (
    SELECT * RENAME (snapshot_date AS last_date) FROM ({{operators/listings}})
    WHERE snapshot_date > ({{plans/last_stored_day}})
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY uuid)
), merged AS (
    SELECT * FROM stored_stations ANTI JOIN newest USING (uuid)
    UNION ALL BY NAME
    SELECT short_id, newest.* FROM newest JOIN stored_stations USING (uuid)
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(short_id), -1) FROM stored_stations) + row_number() OVER (ORDER BY uuid) AS short_id, *
    FROM newest ANTI JOIN stored_stations USING (uuid)
)
SELECT *, {{operators/label_columns}} FROM merged
