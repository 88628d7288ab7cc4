SELECT row_number() OVER (ORDER BY first_date, uuid) - 1 AS short_id, * FROM ({{operators/latest_snapshot}})
