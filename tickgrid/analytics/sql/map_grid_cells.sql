WITH zoomed AS (
    SELECT *, unnest([1, 4, 16]) AS cells_per_degree
    FROM ({{operators/week_prices}}) JOIN stored_stations USING (short_id) WHERE {{operators/usable_position}}
)
SELECT cells_per_degree,
    floor(latitude * cells_per_degree)::INT AS cell_y, floor(longitude * cells_per_degree)::INT AS cell_x,
    fuel, week_total, count(*) AS n_stations, avg(price) AS mean_price, min(price) AS min_price,
    first(short_id ORDER BY price, short_id) AS cheapest_short_id
FROM zoomed GROUP BY ALL
