WITH ticks AS (
    SELECT t.*, short_id AS station, 0 AS batch
    FROM ({{operators/keyed_ticks}}) t JOIN ({{plans/daily_delta_stations}}) ON station_uuid = uuid
    WHERE least(file_day, local_day) > ({{plans/last_stored_day}})
        AND station_uuid IN (SELECT uuid FROM station_snapshots WHERE snapshot_date > ({{plans/last_stored_day}}))
)
SELECT * FROM stored_prices UNION ALL SELECT * FROM ({{operators/regular_prices}})
