WITH days AS (
    SELECT *, min(snapshot_date) OVER station AS first_date, max(snapshot_date) OVER station AS last_date
    FROM ({{operators/listings}}) WINDOW station AS (PARTITION BY uuid)
), placed AS (
    SELECT * FROM days WHERE {{operators/usable_position}}
)
SELECT a.uuid AS new_uuid, b.uuid AS old_uuid, b.last_date AS old_last_date, a.first_date AS new_first_date,
    {{operators/distance_a_to_b}} AS distance_km
FROM placed a JOIN placed b ON a.first_date - b.last_date BETWEEN 1 AND 30
WHERE a.snapshot_date = a.first_date AND b.snapshot_date = b.last_date AND distance_km <= 0.1
QUALIFY row_number() OVER (PARTITION BY a.uuid ORDER BY distance_km, b.last_date DESC, b.uuid) = 1
