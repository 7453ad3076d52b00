-- Raw and IPS-weighted explore click rate per position on training days.
WITH rows AS (
    SELECT * FROM impressions WHERE day < 24 AND is_explore
), per_pos AS (
    SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr FROM rows GROUP BY position
), curve AS (
    SELECT p.position,
           CASE WHEN p.ctr IS NULL THEN 1.0 ELSE least(p.ctr / f.ctr, 1.0) END AS propensity
    FROM per_pos p, (SELECT ctr FROM per_pos WHERE position = 1) f
)
SELECT r.position,
       count(r.clicked) AS rows,
       CASE WHEN count(r.clicked) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE r.clicked) AS DOUBLE) / count(r.clicked) END AS raw_ctr,
       CASE WHEN count(r.clicked) = 0 THEN NULL
            ELSE coalesce(sum(1.0 / greatest(coalesce(c.propensity, 1.0), 0.05)) FILTER (WHERE r.clicked), 0.0)
                 / count(r.clicked) END AS weighted_ctr
FROM rows r LEFT JOIN curve c ON c.position = r.position
GROUP BY r.position
ORDER BY r.position
