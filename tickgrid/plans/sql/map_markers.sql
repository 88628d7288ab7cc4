SELECT * EXCLUDE (lo, hi), row_number() OVER (PARTITION BY fuel, week_total ORDER BY price, short_id)::INT AS draw_order
FROM ({{operators/colour_scale}})
