-- One row per station and day: the later line of a station listed twice.
SELECT uuid, snapshot_date, station_name, brand, street, house_number, post_code, city,
    if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude
FROM station_snapshots
WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid, snapshot_date ORDER BY snapshot_id DESC) = 1
