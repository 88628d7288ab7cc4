WITH ticks AS (SELECT *, station_uuid AS station, 0 AS batch FROM ({{operators/keyed_ticks}}))
SELECT * RENAME (station AS station_uuid) FROM ({{operators/regular_prices}})
