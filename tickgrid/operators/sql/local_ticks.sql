-- All ticks on the local wall clock, with NaN as null.
SELECT tick_id, file_day, tick_time, station_uuid,
    timezone('Europe/Berlin', tick_time) AS local_time,
    local_time::DATE AS local_day,
    time_bucket(INTERVAL 30 MINUTE, local_time) AS day_hours,
    if(isnan(e5), NULL, e5) AS e5, if(isnan(e10), NULL, e10) AS e10, if(isnan(diesel), NULL, diesel) AS diesel
FROM price_ticks
