-- Click rate per position for explore and exploit traffic, relative to position 1.
WITH per_pos AS (
    SELECT is_explore, position, count(*) AS impressions, avg(CAST(clicked AS DOUBLE)) AS ctr
    FROM impressions
    WHERE is_explore IS NOT NULL
    GROUP BY is_explore, position
)
SELECT p.is_explore, p.position, p.impressions, p.ctr,
       CASE WHEN f.ctr IS NULL OR f.ctr = 0 THEN NULL ELSE p.ctr / f.ctr END AS relative_ctr
FROM per_pos p
LEFT JOIN (SELECT is_explore, ctr FROM per_pos WHERE position = 1) f ON f.is_explore = p.is_explore
ORDER BY p.is_explore, p.position
