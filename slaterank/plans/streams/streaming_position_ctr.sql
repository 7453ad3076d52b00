-- Explore click rate and impressions per position over distinct rows.
SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr, count(*) AS impressions
FROM (SELECT DISTINCT * FROM impressions)
WHERE is_explore
GROUP BY position
ORDER BY position
