WITH activity AS ({{operators/active_days}})
SELECT * FROM stored_stations JOIN activity USING (short_id)
WHERE 3 * active_days >= 2 * (SELECT max(active_days) FROM activity)
