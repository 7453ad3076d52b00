-- Clipped inverse-propensity weight (clip 0.05) on every impression.
WITH per_pos AS (
    SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr
    FROM impressions
    WHERE day < 24 AND is_explore
    GROUP BY position
), curve AS (
    SELECT p.position,
           CASE WHEN p.ctr IS NULL THEN 1.0 ELSE least(p.ctr / f.ctr, 1.0) END AS propensity
    FROM per_pos p, (SELECT ctr FROM per_pos WHERE position = 1) f
)
SELECT i.search_id, i.item_id, i.position, i.clicked,
       CASE WHEN i.clicked THEN 1.0 / greatest(coalesce(c.propensity, 1.0), 0.05) ELSE 1.0 END AS ips_weight
FROM impressions i
LEFT JOIN curve c ON c.position = i.position
