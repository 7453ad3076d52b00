-- Explore click-through rate and impressions per position.
SELECT position,
       avg(CAST(clicked AS DOUBLE)) AS ctr,
       count(*) AS impressions
FROM impressions
WHERE is_explore
GROUP BY position
ORDER BY position
