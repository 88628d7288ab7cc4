WITH RECURSIVE loaded_prices AS ({{plans/daily_delta_load}}),
ids AS (SELECT short_id, uuid FROM ({{plans/daily_delta_stations}})),
links AS ({{analytics/reregistered_stations}}),
later AS (
    SELECT * EXCLUDE (n_rows) FROM (WITH stored_prices AS (FROM loaded_prices) FROM ({{plans/weekly_backfill}}))
    WHERE 100 * iso_year + iso_week > (SELECT coalesce(max(100 * iso_year + iso_week), 0) FROM stored_weekly)),
weeks AS (SELECT * {{operators/fuels_without_nan}} FROM stored_weekly UNION ALL FROM later),
owned AS (SELECT * RENAME (uuid AS source_uuid) FROM weeks JOIN ids USING (short_id)),
chains AS (
    SELECT short_id, uuid, uuid AS source_uuid, 0 AS hops FROM ids
    UNION ALL
    SELECT short_id, uuid, old_uuid, hops + 1 FROM chains JOIN links ON source_uuid = new_uuid)
SELECT chains.short_id, uuid, iso_year, iso_week, e10, e5, diesel, source_uuid, hops
FROM chains JOIN owned USING (source_uuid)
QUALIFY hops = min(hops) OVER (PARTITION BY uuid, iso_year, iso_week)
