-- Per day: requests, explore requests, unknown assignments and the explore share.
WITH s AS (SELECT DISTINCT search_id, day, is_explore FROM searches)
SELECT day, count(*) AS requests,
       count(*) FILTER (WHERE is_explore) AS explore,
       count(*) FILTER (WHERE is_explore IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE is_explore IS NULL) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE is_explore) AS DOUBLE)
                 / (count(*) - count(*) FILTER (WHERE is_explore IS NULL)) END AS explore_share
FROM s
GROUP BY day
ORDER BY day
