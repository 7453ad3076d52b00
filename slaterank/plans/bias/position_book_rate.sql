-- Explore booking rate per position, per impression and per click.
SELECT position,
       count(*) AS impressions,
       avg(CAST(booked AS DOUBLE)) AS book_rate,
       CASE WHEN count(*) FILTER (WHERE clicked) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE booked AND clicked) AS DOUBLE) / count(*) FILTER (WHERE clicked)
       END AS book_per_click
FROM impressions
WHERE is_explore
GROUP BY position
ORDER BY position
