WITH fresh AS ({{plans/weekly_full_load}})
SELECT * FROM stored_weekly ANTI JOIN fresh USING (iso_year, iso_week) UNION ALL SELECT * FROM fresh
