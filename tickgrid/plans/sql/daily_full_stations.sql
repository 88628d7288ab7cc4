SELECT row_number() OVER (ORDER BY uuid) - 1 AS short_id, * EXCLUDE (first_date), {{operators/label_columns}}
FROM ({{operators/latest_snapshot}})
