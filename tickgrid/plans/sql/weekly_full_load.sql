WITH dated AS (SELECT *, max(day_hours) OVER () AS newest FROM ({{operators/slot_rows}}))
SELECT short_id, isoyear(day_hours)::INT AS iso_year, least(week(day_hours), 52)::INT AS iso_week,
    avg(e10) AS e10, avg(e5) AS e5, avg(diesel) AS diesel
FROM dated
WHERE day_hours >= newest - INTERVAL 400 DAY
    AND isoyear(newest) - iso_year IN (0, 1) AND week(newest) - iso_week IN (0, 1)
GROUP BY ALL
