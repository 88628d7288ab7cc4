SELECT fuel, week_total, short_id, price, colour, draw_order, popup, longitude, latitude
FROM ({{plans/map_markers}}) JOIN ({{operators/popup_text}}) USING (week_total, short_id)
