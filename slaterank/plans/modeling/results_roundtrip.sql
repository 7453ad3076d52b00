-- Counts, training-day curve and non-model held-out metrics in long form.
WITH counts AS (
    SELECT 'counts' AS section, 'train' AS label, 'rows' AS metric,
           CAST(count(*) FILTER (WHERE day < 24) AS DOUBLE) AS value FROM impressions
    UNION ALL
    SELECT 'counts', 'eval', 'rows', CAST(count(*) FILTER (WHERE day >= 24) AS DOUBLE) FROM impressions
), per_pos AS (
    SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr, count(*) AS impressions
    FROM impressions WHERE day < 24 AND is_explore GROUP BY position
), curve AS (
    SELECT p.position,
           CASE WHEN p.ctr IS NULL THEN 1.0 ELSE least(p.ctr / f.ctr, 1.0) END AS propensity,
           p.impressions
    FROM per_pos p, (SELECT ctr FROM per_pos WHERE position = 1) f
), curve_long AS (
    SELECT 'curve' AS section, CAST(position AS VARCHAR) AS label, 'propensity' AS metric, propensity AS value FROM curve
    UNION ALL
    SELECT 'curve', CAST(position AS VARCHAR), 'impressions', CAST(impressions AS DOUBLE) FROM curve
), stats AS (
    SELECT item_id, (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr
    FROM impressions WHERE day < 24 GROUP BY item_id
), rows AS (
    SELECT i.search_id, i.item_id, i.grade, o.ordering,
           CASE o.ordering WHEN 'prod_score' THEN i.prod_score ELSE coalesce(s.item_ctr, 0.05) END AS score
    FROM impressions i
    LEFT JOIN stats s ON s.item_id = i.item_id
    CROSS JOIN (SELECT unnest(['prod_score', 'item_ctr']) AS ordering) o
    WHERE i.day >= 24
), ranked AS (
    SELECT ordering, search_id, grade,
           row_number() OVER (PARTITION BY ordering, search_id ORDER BY score DESC NULLS LAST, item_id ASC) AS r,
           row_number() OVER (PARTITION BY ordering, search_id ORDER BY grade DESC NULLS LAST, item_id ASC) AS ir
    FROM rows
), per_search AS (
    SELECT ordering, search_id,
           sum(CASE WHEN r <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(r + 1.0) ELSE 0.0 END) AS dcg,
           sum(CASE WHEN ir <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(ir + 1.0) ELSE 0.0 END) AS idcg,
           min(r) FILTER (WHERE grade = 2) AS first_r
    FROM ranked GROUP BY ordering, search_id
), metrics AS (
    SELECT ordering,
           coalesce(avg(dcg / idcg) FILTER (WHERE idcg > 0), 'NaN'::DOUBLE) AS ndcg,
           coalesce(avg(1.0 / first_r), 'NaN'::DOUBLE) AS mrr
    FROM per_search GROUP BY ordering
)
SELECT * FROM counts
UNION ALL SELECT * FROM curve_long
UNION ALL SELECT 'metrics', ordering, 'ndcg@10', ndcg FROM metrics
UNION ALL SELECT 'metrics', ordering, 'mrr', mrr FROM metrics
