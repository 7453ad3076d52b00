-- Offline click estimate per held-out explore page for the logged, prod_score and item_ctr orders.
WITH per_pos AS (
    SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr
    FROM impressions WHERE day < 24 AND is_explore GROUP BY position
), curve AS (
    SELECT p.position,
           CASE WHEN p.ctr IS NULL THEN 1.0 ELSE least(p.ctr / f.ctr, 1.0) END AS propensity
    FROM per_pos p, (SELECT ctr FROM per_pos WHERE position = 1) f
), stats AS (
    SELECT item_id, (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr
    FROM impressions WHERE day < 24 GROUP BY item_id
), rows AS (
    SELECT i.search_id, i.item_id, i.position, i.clicked, o.ordering,
           CASE o.ordering WHEN 'logged' THEN -i.position
                           WHEN 'prod_score' THEN i.prod_score
                           ELSE coalesce(s.item_ctr, 0.05) END AS score
    FROM (SELECT DISTINCT * FROM impressions) i
    LEFT JOIN stats s ON s.item_id = i.item_id
    CROSS JOIN (SELECT unnest(['logged', 'prod_score', 'item_ctr']) AS ordering) o
    WHERE i.day >= 24 AND i.is_explore
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ordering, search_id ORDER BY score DESC NULLS LAST, item_id ASC) AS r
    FROM rows
), per_page AS (
    SELECT k.ordering, k.search_id,
           sum(CASE WHEN k.clicked
                    THEN coalesce(cr.propensity, 0.0) / greatest(coalesce(cp.propensity, 1.0), 0.05)
                    ELSE 0.0 END) AS est
    FROM ranked k
    LEFT JOIN curve cr ON cr.position = k.r
    LEFT JOIN curve cp ON cp.position = k.position
    GROUP BY k.ordering, k.search_id
)
SELECT ordering, count(*) AS pages, coalesce(avg(est), 'NaN'::DOUBLE) AS estimated_clicks_per_page
FROM per_page
GROUP BY ordering
