WITH days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS list_before
    FROM (SELECT DISTINCT snapshot_date FROM station_snapshots)
), states AS (
    SELECT d.snapshot_date, list_before, uuid, bool_or(l.snapshot_date = d.snapshot_date) AS is_listed,
        max(l.snapshot_date) FILTER (l.snapshot_date < d.snapshot_date) AS last_listed
    FROM days d JOIN ({{operators/listings}}) l ON l.snapshot_date <= d.snapshot_date GROUP BY ALL
)
SELECT snapshot_date, uuid,
    CASE WHEN NOT is_listed THEN 'removed' WHEN last_listed IS NULL THEN 'added' ELSE 'returned' END AS change_type,
    last_listed
FROM states WHERE list_before IS NOT NULL AND is_listed = (last_listed IS DISTINCT FROM list_before)
