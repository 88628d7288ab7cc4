WITH ticks AS (
    SELECT t.*, short_id AS station, local_day AS batch
    FROM ({{operators/keyed_ticks}}) t
    JOIN ({{streaming/stream_station_upsert}}) d ON station_uuid = d.uuid
    SEMI JOIN station_snapshots s ON station_uuid = s.uuid AND snapshot_date = file_day
    WHERE local_day = file_day
)
SELECT * RENAME (station AS short_id) FROM ({{operators/regular_prices}})
