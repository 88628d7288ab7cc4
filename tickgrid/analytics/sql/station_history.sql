WITH days AS (
    SELECT *, (station_name, brand, street, house_number, post_code, city, latitude, longitude) AS attributes
    FROM ({{operators/listings}})
), changes AS (
    SELECT * EXCLUDE (attributes) FROM days
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY uuid ORDER BY snapshot_date)
)
SELECT uuid, row_number() OVER station::INT AS version_no, snapshot_date AS valid_from,
    lead(snapshot_date) OVER station AS valid_to, * EXCLUDE (uuid, snapshot_date)
FROM changes WINDOW station AS (PARTITION BY uuid ORDER BY snapshot_date)
