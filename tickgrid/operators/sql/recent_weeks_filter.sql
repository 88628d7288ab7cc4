SELECT * EXCLUDE (newest) FROM (SELECT *, max(day_hours) OVER () AS newest FROM stored_prices)
WHERE day_hours >= newest - INTERVAL 400 DAY
    AND isoyear(newest) - isoyear(day_hours) IN (0, 1) AND week(newest) - least(week(day_hours), 52) IN (0, 1)
