SELECT short_id, isoyear(day_hours)::INT AS iso_year, least(week(day_hours), 52)::INT AS iso_week,
    avg(e10) AS e10, avg(e5) AS e5, avg(diesel) AS diesel, count(*) AS n_rows
FROM ({{operators/slot_rows}}) GROUP BY ALL
