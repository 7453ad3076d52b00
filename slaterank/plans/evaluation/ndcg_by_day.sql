-- Daily NDCG@10 and MRR of prod_score with their search counts.
WITH ranked AS (
    SELECT day, search_id, grade,
           row_number() OVER (PARTITION BY search_id, day ORDER BY prod_score DESC NULLS LAST, item_id ASC) AS r,
           row_number() OVER (PARTITION BY search_id, day ORDER BY grade DESC NULLS LAST, item_id ASC) AS ir
    FROM impressions
), per_search AS (
    SELECT day, search_id,
           sum(CASE WHEN r <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(r + 1.0) ELSE 0.0 END) AS dcg,
           sum(CASE WHEN ir <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(ir + 1.0) ELSE 0.0 END) AS idcg,
           min(r) FILTER (WHERE grade = 2) AS first_r
    FROM ranked GROUP BY day, search_id
)
SELECT day,
       coalesce(avg(dcg / idcg) FILTER (WHERE idcg > 0), 'NaN'::DOUBLE) AS ndcg_at_10,
       count(*) FILTER (WHERE idcg > 0) AS ndcg_searches,
       coalesce(avg(1.0 / first_r), 'NaN'::DOUBLE) AS mrr,
       count(first_r) AS mrr_searches
FROM per_search
GROUP BY day
ORDER BY day
