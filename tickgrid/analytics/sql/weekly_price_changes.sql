WITH prices AS ({{operators/week_prices}})
SELECT p.short_id, p.fuel, p.iso_year, p.iso_week, p.price,
    p.price / w.price AS week_ratio, p.price / y.price AS year_ratio
FROM prices p
LEFT JOIN prices w ON w.short_id = p.short_id AND w.fuel = p.fuel
    AND w.week_total = CASE WHEN p.iso_week = 1 THEN 100 * (p.iso_year - 1) + 52 ELSE p.week_total - 1 END
LEFT JOIN prices y ON y.short_id = p.short_id AND y.fuel = p.fuel AND y.week_total = p.week_total - 100
