-- The lines of all properly named files, with their fields and their file's header names.
WITH texts AS (
    SELECT file_id, 0 AS line_no, header_line AS line_text FROM feed_files
    UNION ALL
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_id), line_text FROM feed_lines
), records AS (
    SELECT file_id, line_no, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM texts
)
SELECT kind, file_day, line.line_no, line.fields, header.fields AS header
FROM ({{sources/proper_files}})
JOIN records line USING (file_id)
JOIN records header USING (file_id)
WHERE line.line_no > 0 AND header.line_no = 0
