WITH loaded_weekly AS ({{plans/weekly_delta_load}}),
outputs(output_name, n_rows, measures) AS (
    SELECT 'stations', count(*), {{plans/station_measures}} FROM stored_stations
    UNION ALL SELECT 'stations_365', count(*), {{plans/station_measures}} FROM ({{plans/stations_active_365}})
    UNION ALL SELECT 'stations_30', count(*), {{plans/station_measures}} FROM ({{plans/stations_active_30}})
    UNION ALL
    SELECT 'prices', count(*), [('Day_Hours', count(*), NULL), ('short_id', count(*), sum(short_id)::DOUBLE),
        ('e5', count(e5), sum(e5)), ('e10', count(e10), sum(e10)), ('diesel', count(diesel), sum(diesel))]
    FROM ({{operators/slot_rows}})
    UNION ALL
    SELECT 'weekly', count(*), [('short_id', count(*), sum(short_id)::DOUBLE),
        ('year', count(*), sum(iso_year)), ('week', count(*), sum(iso_week)),
        ('e5', count(e5), sum(e5)), ('e10', count(e10), sum(e10)), ('diesel', count(diesel), sum(diesel))]
    FROM (SELECT * {{operators/fuels_without_nan}} FROM loaded_weekly)
    UNION ALL
    SELECT 'week_lookup', count(*), [('year', count(*), sum(iso_year)::DOUBLE), ('week', count(*), sum(iso_week)),
        ('week_total', count(*), sum(week_total)), ('week_string', count(*), sum(length(week_string)))]
    FROM (WITH stored_weekly AS (FROM loaded_weekly) FROM ({{plans/week_lookup}}))
)
SELECT output_name, measure[1] AS column_name, n_rows, measure[2] AS n_values, measure[3] AS total
FROM (SELECT output_name, n_rows, unnest(measures) AS measure FROM outputs)
