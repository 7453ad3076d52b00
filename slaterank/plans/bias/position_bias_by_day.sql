-- Propensity curve per day; days without a usable position-1 rate give no rows.
WITH per_pos AS (
    SELECT day, position, avg(CAST(clicked AS DOUBLE)) AS ctr, count(*) AS impressions
    FROM impressions
    WHERE is_explore
    GROUP BY day, position
), first_pos AS (
    SELECT day, ctr AS ctr_1 FROM per_pos WHERE position = 1 AND ctr > 0
)
SELECT p.day, p.position,
       CASE WHEN p.ctr IS NULL THEN 1.0 ELSE least(p.ctr / f.ctr_1, 1.0) END AS propensity,
       p.impressions
FROM per_pos p
JOIN first_pos f ON f.day = p.day
ORDER BY p.day, p.position
