CASE WHEN hi = lo THEN 0 ELSE least(greatest(floor(256 * (price - lo) / (hi - lo)), 0), 255) END
