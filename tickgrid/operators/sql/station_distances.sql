-- Brute force: the distance between any two stations with usable coordinates.
WITH placed AS (SELECT * FROM stored_stations WHERE {{operators/usable_position}})
SELECT a.short_id, b.short_id AS neighbour_id, {{operators/distance_a_to_b}} AS distance_km
FROM placed a JOIN placed b ON a.short_id <> b.short_id
