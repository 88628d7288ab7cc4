SELECT fuel, 100 * iso_year + iso_week AS week_total, quantile_cont(price, 0.05) AS lo, quantile_cont(price, 0.95) AS hi
FROM ({{operators/complete_cases}}) UNPIVOT (price FOR fuel IN (e5, e10, diesel))
GROUP BY ALL
