SELECT fuel, isodow(local_time)::INT AS iso_weekday, hour(local_time)::INT AS hour_of_day,
    count(*) FILTER (step > 0) AS n_rises, count(*) FILTER (step < 0) AS n_cuts,
    avg(step) FILTER (step > 0) AS mean_rise, avg(-step) FILTER (step < 0) AS mean_cut,
    count(DISTINCT station_uuid) AS n_stations
FROM ({{analytics/price_steps}}) WHERE step <> 0 GROUP BY ALL
