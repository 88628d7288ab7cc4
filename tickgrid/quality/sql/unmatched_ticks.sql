SELECT tick_id, file_day, station_uuid,
    CASE WHEN station_uuid IS NULL THEN 'no_uuid'
        WHEN station_uuid IN (SELECT uuid FROM station_snapshots) THEN 'listed_other_day'
        WHEN short_id IS NOT NULL THEN 'stored_only'
        ELSE 'unknown' END AS reason,
    short_id
FROM price_ticks
ANTI JOIN station_snapshots s ON s.uuid = station_uuid AND snapshot_date = file_day
LEFT JOIN stored_stations d ON d.uuid = station_uuid
