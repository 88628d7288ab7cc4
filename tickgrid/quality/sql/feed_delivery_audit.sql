WITH files AS (
    SELECT *, string_split(header_line, ',') AS actual,
        (SELECT count(*) FROM feed_lines l WHERE l.file_id = f.file_id) AS n_lines
    FROM ({{sources/proper_files}}) f
), days AS (
    SELECT unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY))::DATE AS file_day FROM files
), expected AS (
    SELECT file_day, unnest(['prices', 'stations']) AS kind, string_split(unnest([
        'date,station_uuid,diesel,e5,e10,dieselchange,e5change,e10change',
        'uuid,name,brand,street,house_number,post_code,city,latitude,longitude,openingtimes_json'
    ]), ',') AS usual
    FROM days
)
SELECT kind, file_day, CASE WHEN n_lines IS NULL THEN 'missing' WHEN n_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
    n_lines,
    CASE WHEN n_lines IS NOT NULL
        THEN array_to_string(list_sort([c FOR c IN usual IF c NOT IN actual]), ',') END AS missing_columns,
    array_to_string(list_sort([c FOR c IN actual IF c NOT IN usual]), ',') AS extra_columns
FROM expected LEFT JOIN files USING (kind, file_day)
