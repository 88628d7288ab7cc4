SELECT * FROM stored_prices WHERE day_hours >= (SELECT max(day_hours) FROM stored_prices) - INTERVAL 365 DAY
