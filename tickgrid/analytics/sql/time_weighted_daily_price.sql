WITH holds AS (
    SELECT station_uuid, fuel, price, local_day AS first_day, epoch_us(tick_time) AS since,
        least(lead(since) OVER (PARTITION BY station_uuid, fuel ORDER BY tick_time, tick_id), since + 86400000000)
            AS until
    FROM ({{operators/tick_prices}})
), days AS (
    SELECT *, first_day + unnest([0, 1, 2]) AS local_day FROM holds WHERE price > 0
), pieces AS (
    SELECT *, least(until, epoch_us(timezone('Europe/Berlin', (local_day + 1)::TIMESTAMP)))
        - greatest(since, epoch_us(timezone('Europe/Berlin', local_day::TIMESTAMP))) AS micros
    FROM days
)
SELECT station_uuid, fuel, local_day, sum(micros) / 1e6 AS held_seconds, sum(price * micros) / sum(micros) AS mean_price
FROM pieces WHERE micros > 0 GROUP BY ALL
