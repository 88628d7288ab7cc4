SELECT tick_id, fuel, station_uuid, local_day, price, median(price) OVER one_day AS day_median
FROM ({{operators/tick_prices}}) WHERE price > 0
WINDOW one_day AS (PARTITION BY station_uuid, fuel, local_day)
QUALIFY count(*) OVER one_day >= 5 AND (price > 2 * day_median OR price < day_median / 2)
