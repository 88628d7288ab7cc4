SELECT file_day, station_uuid, sum(count(*)) OVER (PARTITION BY file_day)::BIGINT AS file_ticks, count(*) AS est_ticks
FROM price_ticks WHERE station_uuid IS NOT NULL GROUP BY file_day, station_uuid
QUALIFY est_ticks >= 0.015::DOUBLE * file_ticks
