SELECT tick_id, local_day, (hour(local_time) * 60 + minute(local_time))::INT AS minute_of_day, day_hours
FROM ({{operators/local_ticks}})
