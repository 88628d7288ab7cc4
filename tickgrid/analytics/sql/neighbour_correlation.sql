WITH pairs AS ({{operators/three_nearest}}), series AS (
    SELECT * FROM ({{operators/slot_series}}) WHERE fuel = 'e10'
), measured AS (
    SELECT p.short_id, neighbour_id, count(*) AS n_slots,
        CASE WHEN count(*) >= 48 AND min(a.price) < max(a.price) AND min(b.price) < max(b.price)
            THEN corr(a.price, b.price) END AS correlation
    FROM pairs p JOIN series a USING (short_id) JOIN series b ON b.short_id = neighbour_id AND b.day_hours = a.day_hours
    GROUP BY ALL
)
SELECT pairs.*, coalesce(n_slots, 0) AS n_slots, correlation
FROM pairs LEFT JOIN measured USING (short_id, neighbour_id)
