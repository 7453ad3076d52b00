-- IPS weights on distinct rows, curve from the stored log's training-day explore rows.
WITH per_pos AS (
    SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr
    FROM impressions WHERE day < 24 AND is_explore GROUP BY position
), curve AS (
    SELECT p.position,
           CASE WHEN p.ctr IS NULL THEN 1.0 ELSE least(p.ctr / f.ctr, 1.0) END AS propensity
    FROM per_pos p, (SELECT ctr FROM per_pos WHERE position = 1) f
)
SELECT d.search_id, d.item_id, d.position, d.clicked,
       CASE WHEN d.clicked THEN 1.0 / greatest(coalesce(c.propensity, 1.0), 0.05) ELSE 1.0 END AS ips_weight
FROM (SELECT DISTINCT search_id, item_id, position, clicked FROM impressions) d
LEFT JOIN curve c ON c.position = d.position
