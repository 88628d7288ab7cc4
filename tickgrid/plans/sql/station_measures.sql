-- The number of values and their total for each column of a station table.
[('short_id', count(short_id), sum(short_id)::DOUBLE), ('last_date', count(last_date), NULL),
    ('uuid', count(uuid), sum(length(uuid))), ('name', count(station_name), sum(length(station_name))),
    ('brand', count(brand), sum(length(brand))), ('street', count(street), sum(length(street))),
    ('house_number', count(house_number), sum(length(house_number))),
    ('post_code', count(post_code), sum(length(post_code))), ('city', count(city), sum(length(city))),
    ('latitude', count(*) FILTER (NOT isnan(latitude)), sum(latitude) FILTER (NOT isnan(latitude))),
    ('longitude', count(*) FILTER (NOT isnan(longitude)), sum(longitude) FILTER (NOT isnan(longitude)))]
