SELECT file_day, count(tick_time) AS n_good, count(*) - n_good AS n_bad,
    max(tick_time) AS newest_tick, sum(e10) AS e10_sum
FROM ({{sources/feed_records}}) LEFT JOIN ({{sources/scan_price_csv}}) USING (file_day, line_no)
WHERE kind = 'prices' GROUP BY file_day
