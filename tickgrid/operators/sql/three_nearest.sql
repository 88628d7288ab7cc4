SELECT * FROM ({{operators/station_distances}})
WHERE distance_km <= 5
QUALIFY row_number() OVER (PARTITION BY short_id ORDER BY distance_km, neighbour_id) <= 3
