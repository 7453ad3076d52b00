-- Propensity per position relative to position 1, training-day explore rows.
WITH per_pos AS (
    SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr, count(*) AS impressions
    FROM impressions
    WHERE day < 24 AND is_explore
    GROUP BY position
), first_pos AS (
    SELECT ctr AS ctr_1 FROM per_pos WHERE position = 1
)
SELECT position,
       CASE WHEN ctr IS NULL THEN 1.0 ELSE least(ctr / ctr_1, 1.0) END AS propensity,
       impressions
FROM per_pos, first_pos
ORDER BY position
