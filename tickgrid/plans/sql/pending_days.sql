WITH days AS (
    SELECT unnest(generate_series(
        max(day_hours) + INTERVAL 1 DAY, (SELECT max(file_day) + 1 FROM price_ticks) + TIME '04:11', INTERVAL 1 DAY
    ))::DATE AS pending_day
    FROM stored_prices
)
SELECT pending_day,
    (SELECT count(*) FROM price_ticks WHERE file_day = pending_day) AS n_ticks,
    (SELECT count(*) FROM station_snapshots WHERE snapshot_date = pending_day) AS n_snapshots
FROM days
