WITH ticks AS (
    SELECT t.*, short_id AS station, 0 AS batch
    FROM ({{operators/keyed_ticks}}) t JOIN ({{plans/daily_full_stations}}) ON station_uuid = uuid
)
SELECT * RENAME (station AS short_id) FROM ({{operators/regular_prices}})
