-- Per event day: distinct rows, rows logged over an hour after their search, largest delay.
WITH d AS (
    SELECT DISTINCT search_id, item_id, day,
           epoch_us(logged_at) - (1772409600 + ts) * 1000000 AS delay_us
    FROM impressions
)
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_rows,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d
GROUP BY day
ORDER BY day
