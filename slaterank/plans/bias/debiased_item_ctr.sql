-- Plain and IPS-weighted smoothed click rate per listing on training days.
WITH train AS (
    SELECT * FROM impressions WHERE day < 24
), per_pos AS (
    SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr
    FROM train WHERE is_explore GROUP BY position
), curve AS (
    SELECT p.position,
           CASE WHEN p.ctr IS NULL THEN 1.0 ELSE least(p.ctr / f.ctr, 1.0) END AS propensity
    FROM per_pos p, (SELECT ctr FROM per_pos WHERE position = 1) f
), weighted AS (
    SELECT t.item_id, t.clicked,
           CASE WHEN t.clicked THEN 1.0 / greatest(coalesce(c.propensity, 1.0), 0.05) ELSE 1.0 END AS w
    FROM train t LEFT JOIN curve c ON c.position = t.position
)
SELECT item_id,
       count(*) AS impressions,
       count(*) FILTER (WHERE clicked) AS clicks,
       (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr,
       (coalesce(sum(w) FILTER (WHERE clicked), 0.0) + 2.0) / (count(*) + 40.0) AS weighted_ctr
FROM weighted
GROUP BY item_id
