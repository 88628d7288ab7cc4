WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM ({{operators/station_distances}}) WHERE distance_km <= 2
), reach (short_id, member) AS (
    SELECT short_id, short_id FROM stored_stations
    UNION
    SELECT reach.short_id, neighbour_id FROM reach JOIN links ON member = links.short_id
)
SELECT short_id, min(member) AS market_id, count(*) AS market_size FROM reach GROUP BY short_id
