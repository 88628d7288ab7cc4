SELECT week_total, short_id, week_string, e10, e5, diesel, latitude, longitude, display_name,
    (e10 + e5 + diesel) / 3 AS blended_price
FROM ({{operators/complete_cases}}) JOIN ({{plans/week_lookup}}) USING (iso_year, iso_week)
