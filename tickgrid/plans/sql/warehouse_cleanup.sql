WITH outputs AS (
    SELECT 'prices' AS output_name, short_id, list_sum([e5, e10, diesel]) AS total FROM ({{operators/slot_rows}})
    UNION ALL
    SELECT 'weekly', short_id, list_sum([e5, e10, diesel])
    FROM (SELECT * {{operators/fuels_without_nan}} FROM ({{plans/weekly_delta_load}}))
    UNION ALL SELECT 'wide', split_part(column_name, '_', 2)::BIGINT, price FROM ({{plans/wide_load}})
    UNION ALL SELECT 'stations_365', short_id, NULL FROM ({{plans/stations_active_365}})
    UNION ALL SELECT 'stations_30', short_id, NULL FROM ({{plans/stations_active_30}})
)
SELECT output_name, short_id, count(*) AS n_rows, sum(total) AS price_sum FROM outputs GROUP BY ALL
