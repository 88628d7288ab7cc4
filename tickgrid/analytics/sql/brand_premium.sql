WITH offers AS (
    SELECT short_id, area, fuel, week_total, price, coalesce(nullif(lower(trim(brand, ' ')), ''), '(none)') AS brand_key
    FROM ({{operators/week_prices}}) JOIN ({{operators/postal_stations}}) USING (short_id)
), ratios AS (
    SELECT own.brand_key, own.short_id, fuel, week_total, any_value(own.price) / avg(rival.price) AS ratio
    FROM offers own JOIN offers rival USING (area, fuel, week_total)
    WHERE own.brand_key <> rival.brand_key GROUP BY ALL
)
SELECT brand_key, fuel, count(DISTINCT short_id) AS n_stations, count(*) AS n_prices, avg(ratio) AS price_ratio
FROM ratios GROUP BY ALL
