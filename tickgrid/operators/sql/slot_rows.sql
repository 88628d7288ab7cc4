-- The stored price rows in double precision, with NaN as null.
SELECT short_id, day_hours, day_hours::DATE AS local_day,
    if(isnan(e5), NULL, e5::DOUBLE) AS e5,
    if(isnan(e10), NULL, e10::DOUBLE) AS e10,
    if(isnan(diesel), NULL, diesel::DOUBLE) AS diesel
FROM stored_prices
