SELECT coalesce(max(day_hours)::DATE, DATE '0001-01-01') FROM stored_prices
