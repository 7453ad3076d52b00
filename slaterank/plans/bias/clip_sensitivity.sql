-- Mean and largest IPS weight and share of clipped clicks per clip value.
WITH per_pos AS (
    SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr
    FROM impressions WHERE day < 24 AND is_explore GROUP BY position
), curve AS (
    SELECT p.position,
           CASE WHEN p.ctr IS NULL THEN 1.0 ELSE least(p.ctr / f.ctr, 1.0) END AS propensity
    FROM per_pos p, (SELECT ctr FROM per_pos WHERE position = 1) f
), clips AS (
    SELECT unnest([0.01, 0.02, 0.05, 0.1, 0.2, 0.5]) AS clip
), rows AS (
    SELECT i.clicked, coalesce(c.propensity, 1.0) AS propensity
    FROM impressions i LEFT JOIN curve c ON c.position = i.position
)
SELECT k.clip,
       avg(CASE WHEN r.clicked THEN 1.0 / greatest(r.propensity, k.clip) ELSE 1.0 END) AS mean_weight,
       max(CASE WHEN r.clicked THEN 1.0 / greatest(r.propensity, k.clip) ELSE 1.0 END) AS max_weight,
       count(*) FILTER (WHERE r.clicked) AS clicked_rows,
       CASE WHEN count(*) FILTER (WHERE r.clicked) = 0 THEN 0.0
            ELSE CAST(count(*) FILTER (WHERE r.clicked AND r.propensity < k.clip) AS DOUBLE)
                 / count(*) FILTER (WHERE r.clicked)
       END AS clipped_share
FROM clips k, rows r
GROUP BY k.clip
ORDER BY k.clip
