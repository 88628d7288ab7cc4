SELECT * FROM ({{operators/enrich_weekly}})
WHERE display_name IS NOT NULL AND NOT isnan(COLUMNS(['e5', 'e10', 'diesel', 'latitude', 'longitude']))
