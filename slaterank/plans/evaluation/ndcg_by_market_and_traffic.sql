-- NDCG@10 of the shown order per market and traffic type on held-out days.
WITH ranked AS (
    SELECT city_id, is_explore, search_id, grade,
           row_number() OVER (PARTITION BY search_id, city_id, is_explore ORDER BY position ASC, item_id ASC) AS r,
           row_number() OVER (PARTITION BY search_id, city_id, is_explore ORDER BY grade DESC NULLS LAST, item_id ASC) AS ir
    FROM impressions WHERE day >= 24 AND is_explore IS NOT NULL
), per_search AS (
    SELECT city_id, is_explore, search_id,
           sum(CASE WHEN r <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(r + 1.0) ELSE 0.0 END) AS dcg,
           sum(CASE WHEN ir <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(ir + 1.0) ELSE 0.0 END) AS idcg
    FROM ranked GROUP BY city_id, is_explore, search_id
)
SELECT city_id, is_explore, avg(dcg / idcg) AS ndcg_at_10, count(*) AS searches
FROM per_search WHERE idcg > 0
GROUP BY city_id, is_explore
