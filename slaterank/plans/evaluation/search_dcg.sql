-- DCG@10 of prod_score and ideal DCG@10 per search.
WITH ranked AS (
    SELECT search_id, grade,
           row_number() OVER (PARTITION BY search_id ORDER BY prod_score DESC NULLS LAST, item_id ASC) AS r,
           row_number() OVER (PARTITION BY search_id ORDER BY grade DESC NULLS LAST, item_id ASC) AS ir
    FROM impressions
), per_search AS (
    SELECT search_id,
           sum(CASE WHEN r <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(r + 1.0) ELSE 0.0 END) AS dcg,
           sum(CASE WHEN ir <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(ir + 1.0) ELSE 0.0 END) AS idcg
    FROM ranked GROUP BY search_id
)
SELECT search_id, dcg, idcg, CASE WHEN idcg = 0 THEN NULL ELSE dcg / idcg END AS ndcg
FROM per_search
