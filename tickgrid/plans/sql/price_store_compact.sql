SELECT local_day, day_hours, short_id, avg(e5)::FLOAT AS e5, avg(e10)::FLOAT AS e10, avg(diesel)::FLOAT AS diesel,
    count(*) AS n_source_rows
FROM ({{operators/slot_rows}}) GROUP BY ALL
