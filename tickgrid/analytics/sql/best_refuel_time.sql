WITH prices AS ({{operators/slot_prices}}), days AS (
    SELECT short_id, fuel, local_day, min(price) AS low, max(price) AS high FROM prices GROUP BY ALL
), wins AS (
    SELECT short_id, fuel, (hour(day_hours) * 60 + minute(day_hours))::INT AS best_minute,
        count(DISTINCT local_day) AS days_won
    FROM prices JOIN days USING (short_id, fuel, local_day) WHERE price = low GROUP BY ALL
), series AS (
    SELECT short_id, fuel, count(*) AS n_days, median(high - low) AS median_range FROM days GROUP BY ALL
)
SELECT short_id, fuel, n_days, best_minute, days_won, median_range
FROM series JOIN wins USING (short_id, fuel)
QUALIFY row_number() OVER (PARTITION BY short_id, fuel ORDER BY days_won DESC, best_minute) = 1
