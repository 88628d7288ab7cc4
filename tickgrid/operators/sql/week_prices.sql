-- One row per stored weekly row and positive price.
SELECT *, 100 * iso_year + iso_week AS week_total
FROM stored_weekly UNPIVOT (price FOR fuel IN (e5, e10, diesel))
WHERE price > 0 AND NOT isnan(price)
