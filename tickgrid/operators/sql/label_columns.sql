coalesce(brand, station_name) || ', ' || concat(street, ' ', house_number, ', ', post_code, ' ', city) AS label,
coalesce(brand, station_name) || ' ' || chr(10)
    || concat(street, ' ', house_number, ' ', chr(10), post_code, ' ', city) AS label_block
