WITH scaled AS (
    SELECT fuel, week_total, short_id, latitude, longitude, price,
        quantile_cont(price, 0.05) OVER one_map AS lo, quantile_cont(price, 0.95) OVER one_map AS hi
    FROM ({{plans/map_rows}}) UNPIVOT (price FOR fuel IN (e5, e10, diesel))
    WINDOW one_map AS (PARTITION BY fuel, week_total)
)
SELECT * FROM scaled JOIN ({{operators/palette}}) ON bin = {{operators/colour_bin}}
