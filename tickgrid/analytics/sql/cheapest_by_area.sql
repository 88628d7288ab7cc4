SELECT area, fuel, week_total, row_number() OVER (market ORDER BY price, short_id)::INT AS price_rank,
    short_id, coalesce(brand, station_name) AS display_name, price, avg(price) OVER market AS area_mean
FROM ({{operators/week_prices}}) JOIN ({{operators/postal_stations}}) USING (short_id)
WINDOW market AS (PARTITION BY area, fuel, week_total)
QUALIFY price_rank <= 5
