WITH pairs AS ({{operators/three_nearest}}), rises AS (
    SELECT short_id, epoch_us(tick_time) AS micros
    FROM ({{analytics/price_steps}}) JOIN stored_stations ON station_uuid = uuid WHERE fuel = 'e10' AND step > 0
), delays AS (
    SELECT p.short_id, neighbour_id, own.micros, (answer.micros - own.micros) / 1e6 AS delay
    FROM pairs p LEFT JOIN rises own USING (short_id)
    ASOF LEFT JOIN rises answer ON answer.short_id = neighbour_id AND own.micros < answer.micros
)
SELECT short_id, neighbour_id, count(micros) AS n_rises, count(*) FILTER (delay <= 3600) AS n_followed,
    avg(delay) FILTER (delay <= 3600) AS mean_delay_seconds
FROM delays GROUP BY ALL
