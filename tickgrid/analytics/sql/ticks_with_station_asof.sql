SELECT tick_id, station_uuid, local_day, snapshot_date, brand, post_code
FROM ({{operators/local_ticks}}) t
ASOF LEFT JOIN ({{operators/listings}}) l ON station_uuid = uuid AND local_day >= snapshot_date
