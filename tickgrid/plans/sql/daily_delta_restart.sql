-- Without stored prices, the batches start with the first price file.
WITH eve AS (
    SELECT coalesce(max(day_hours)::DATE, (SELECT min(file_day) - 1 FROM price_ticks)) FROM stored_prices
), listed AS (
    SELECT DISTINCT uuid, (snapshot_date - (FROM eve) - 1) // 14 AS batch
    FROM ({{operators/listings}})
    WHERE snapshot_date > (FROM eve) AND snapshot_date <= (SELECT max(file_day) FROM price_ticks)
), ids AS (
    SELECT uuid, short_id FROM stored_stations
    UNION ALL
    SELECT uuid,
        (SELECT coalesce(max(short_id), -1) FROM stored_stations) + row_number() OVER (ORDER BY min(batch), uuid)
    FROM listed ANTI JOIN stored_stations USING (uuid) GROUP BY uuid
), ticks AS (
    SELECT t.*, short_id AS station, batch
    FROM ({{operators/keyed_ticks}}) t JOIN ids ON station_uuid = ids.uuid JOIN listed USING (uuid)
    WHERE least(file_day, local_day) > (FROM eve)
        AND local_day <= (SELECT max(file_day) FROM price_ticks)
        AND batch = (file_day - (FROM eve) - 1) // 14
        AND batch = (local_day - (FROM eve) - 1) // 14
)
SELECT * RENAME (station AS short_id) FROM ({{operators/regular_prices}})
