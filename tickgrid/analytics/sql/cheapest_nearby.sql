WITH newest AS (
    SELECT * FROM ({{operators/tick_prices}})
    QUALIFY row_number() OVER (PARTITION BY station_uuid, fuel ORDER BY tick_time DESC, tick_id DESC) = 1
), offers AS (
    SELECT short_id, fuel, price FROM newest JOIN stored_stations ON station_uuid = uuid
    WHERE price > 0 AND tick_time >= (SELECT max(tick_time) FROM price_ticks) - INTERVAL 24 HOUR
        AND {{operators/usable_position}}
), rivals AS (
    SELECT d.short_id, fuel, count(*) OVER asker AS n_nearby, neighbour_id, price AS best_price, distance_km
    FROM ({{operators/station_distances}}) d JOIN offers ON offers.short_id = neighbour_id
    WHERE distance_km <= 5
    WINDOW asker AS (PARTITION BY d.short_id, fuel)
    QUALIFY row_number() OVER (asker ORDER BY price, distance_km, neighbour_id) = 1
)
SELECT short_id, fuel, price, coalesce(n_nearby, 0) AS n_nearby, neighbour_id AS best_short_id, best_price,
    distance_km AS best_km
FROM offers LEFT JOIN rivals USING (short_id, fuel)
