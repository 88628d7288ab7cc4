WITH areas AS (
    SELECT fuel, week_total, area, avg(longitude) AS centre_x, avg(latitude) AS centre_y, count(*) AS n_stations,
        median(price) AS price
    FROM (FROM ({{plans/map_rows}}) UNPIVOT (price FOR fuel IN (e5, e10, diesel)))
    JOIN (SELECT short_id, area FROM ({{operators/postal_stations}})) USING (short_id)
    WHERE price > 0 AND {{operators/usable_position}}
    GROUP BY ALL
), scaled AS (
    SELECT *, quantile_cont(price, 0.05) OVER one_map AS lo, quantile_cont(price, 0.95) OVER one_map AS hi
    FROM areas WINDOW one_map AS (PARTITION BY fuel, week_total)
)
SELECT * EXCLUDE (lo, hi, bin), 6 AS radius,
    '<b>area</b>: ' || area || '<br><b>n_stations</b>: ' || n_stations || '<br>' AS tooltip
FROM scaled JOIN ({{operators/palette}}) ON bin = {{operators/colour_bin}}
