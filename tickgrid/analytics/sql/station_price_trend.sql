WITH points AS (
    SELECT *, (date_trunc('week', make_date(iso_year, 1, 4))::DATE - DATE '2001-01-01') / 7 + iso_week AS week_no
    FROM ({{operators/week_prices}})
)
SELECT short_id, fuel, count(*) AS n_weeks,
    CASE WHEN min(price) = max(price) THEN 0 ELSE regr_slope(price, week_no) END AS slope,
    regr_intercept(price, week_no) + slope * max(week_no) AS trend_price,
    CASE WHEN min(price) < max(price) THEN pow(corr(price, week_no), 2) END AS r_squared
FROM points GROUP BY short_id, fuel HAVING count(*) >= 3
