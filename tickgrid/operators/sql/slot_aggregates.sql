SELECT station_uuid, day_hours, count(*) AS n_ticks,
    avg(e5) AS e5_mean, avg(e10) AS e10_mean, avg(diesel) AS diesel_mean,
    arg_max(e5, (tick_time, tick_id)) AS e5_last,
    arg_max(e10, (tick_time, tick_id)) AS e10_last,
    arg_max(diesel, (tick_time, tick_id)) AS diesel_last,
    coalesce(e5_mean > 0 OR e10_mean > 0 OR diesel_mean > 0, false) AS is_open
FROM ({{operators/keyed_ticks}}) GROUP BY station_uuid, day_hours
