-- NDCG@k for k = 1..20 of prod_score and item_ctr on held-out days.
WITH stats AS (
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
    SELECT ordering, search_id, k,
           sum(CASE WHEN r <= k AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(r + 1.0) ELSE 0.0 END) AS dcg,
           sum(CASE WHEN ir <= k AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(ir + 1.0) ELSE 0.0 END) AS idcg
    FROM ranked CROSS JOIN (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS k) ks
    GROUP BY ordering, search_id, k
)
SELECT ordering, k,
       coalesce(avg(dcg / idcg) FILTER (WHERE idcg > 0), 'NaN'::DOUBLE) AS ndcg,
       count(*) FILTER (WHERE idcg > 0) AS searches
FROM per_search
GROUP BY ordering, k
ORDER BY ordering, k
