-- The stored stations with a well-formed post code.
SELECT *, left(post_code, 1) AS zone, left(post_code, 2) AS area
FROM stored_stations WHERE regexp_full_match(post_code, '[0-9]{5}')
