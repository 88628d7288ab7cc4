WITH named AS (
    SELECT *,
        '<b>Name</b>: ' || replace(replace(replace(display_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '<br>'
            AS tooltip
    FROM ({{plans/map_rows}})
)
SELECT week_total, short_id,
    tooltip || '<b>e10</b>: ' || regexp_replace(printf('%.3f', e10), '0{1,2}$', '')
        || '<br><b>e5</b>: ' || regexp_replace(printf('%.3f', e5), '0{1,2}$', '')
        || '<br><b>diesel</b>: ' || regexp_replace(printf('%.3f', diesel), '0{1,2}$', '') || '<br>' AS popup,
    tooltip
FROM named
