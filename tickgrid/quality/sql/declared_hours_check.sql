-- Brute force: every covered minute of the week is listed.
WITH newest AS (
    SELECT uuid, CASE WHEN json_valid(openingtimes_json) THEN openingtimes_json END AS document
    FROM station_snapshots WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY snapshot_date DESC, snapshot_id DESC) = 1
), entries AS (
    SELECT uuid, entry ->> 'from' AS opens, entry ->> 'to' AS closes, unnest(entry ->> '$.days[*]') AS weekday
    FROM (SELECT uuid, unnest(json_extract(document, '$.hours[*]')) AS entry FROM newest)
), periods AS (
    SELECT uuid, (try_cast(weekday AS INT) - 1) * 1440 AS midnight,
        try_cast(opens[:2] AS INT) * 60 + try_cast(opens[4:] AS INT) AS since,
        try_cast(closes[:2] AS INT) * 60 + try_cast(closes[4:] AS INT) + 1440 * (closes <= opens)::INT AS until
    FROM entries
    WHERE regexp_full_match(weekday, '[1-7]')
        AND regexp_full_match(COLUMNS(['opens', 'closes']), '([01]\d|2[0-3]):[0-5]\d|24:00')
), covered AS (
    SELECT DISTINCT uuid, (midnight + unnest(range(since, until))) % 10080 AS week_minute FROM periods
), weekdays AS (
    SELECT uuid, unnest(range(1, 8))::INT AS iso_weekday FROM (SELECT DISTINCT uuid FROM covered)
), opening AS (
    SELECT uuid, week_minute // 1440 + 1 AS iso_weekday, count(*) AS open_minutes FROM covered GROUP BY ALL
), sent AS (
    SELECT station_uuid AS uuid, isodow(local_time) AS iso_weekday, count(*) AS n_ticks, count(week_minute) AS n_inside
    FROM ({{operators/keyed_ticks}})
    LEFT JOIN covered ON station_uuid = covered.uuid
        AND week_minute = (isodow(local_time) - 1) * 1440 + hour(local_time) * 60 + minute(local_time)
    GROUP BY ALL
)
SELECT uuid, weekdays.iso_weekday, coalesce(open_minutes, 0)::INT AS open_minutes,
    coalesce(n_ticks, 0) AS n_ticks, coalesce(sent.n_ticks - n_inside, 0) AS n_outside
FROM weekdays LEFT JOIN opening USING (uuid, iso_weekday) LEFT JOIN sent USING (uuid, iso_weekday)
