SELECT *, split_part(file_path, '/', 1) AS kind, try_cast(left(split_part(file_path, '/', 4), 10) AS DATE) AS file_day
FROM feed_files
WHERE kind IN ('prices', 'stations') AND file_path = kind || strftime(file_day, '/%Y/%m/%Y-%m-%d-') || kind || '.csv'
