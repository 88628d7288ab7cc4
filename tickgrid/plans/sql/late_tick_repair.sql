WITH touched AS (
    SELECT *, station_uuid AS station, local_day AS batch FROM ({{operators/keyed_ticks}})
    QUALIFY bool_or(file_day > local_day) OVER (PARTITION BY station_uuid, local_day)
), punctual AS (
    WITH ticks AS (FROM touched WHERE file_day <= local_day) FROM ({{operators/regular_prices}})
), repaired AS (
    WITH ticks AS (FROM touched) FROM ({{operators/regular_prices}})
)
SELECT station AS station_uuid, day_hours, repaired.e5, repaired.e10, repaired.diesel,
    punctual.station IS NULL AS is_new
FROM repaired LEFT JOIN punctual USING (station, day_hours)
