-- Per held-out search: NDCG@10 and first grade-2 reciprocal rank, prod_score and item_ctr.
WITH stats AS (
    SELECT item_id, (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr
    FROM impressions WHERE day < 24 GROUP BY item_id
), ranked AS (
    SELECT i.search_id, i.grade,
           row_number() OVER (PARTITION BY i.search_id ORDER BY i.prod_score DESC NULLS LAST, i.item_id ASC) AS rp,
           row_number() OVER (PARTITION BY i.search_id ORDER BY coalesce(s.item_ctr, 0.05) DESC, i.item_id ASC) AS rc,
           row_number() OVER (PARTITION BY i.search_id ORDER BY i.grade DESC NULLS LAST, i.item_id ASC) AS ir
    FROM impressions i LEFT JOIN stats s ON s.item_id = i.item_id
    WHERE i.day >= 24
), per_search AS (
    SELECT search_id,
           sum(CASE WHEN rp <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(rp + 1.0) ELSE 0.0 END) AS dcg_p,
           sum(CASE WHEN rc <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(rc + 1.0) ELSE 0.0 END) AS dcg_c,
           sum(CASE WHEN ir <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(ir + 1.0) ELSE 0.0 END) AS idcg,
           min(rp) FILTER (WHERE grade = 2) AS fp,
           min(rc) FILTER (WHERE grade = 2) AS fc
    FROM ranked GROUP BY search_id
)
SELECT search_id,
       CASE WHEN idcg = 0 THEN NULL ELSE dcg_p / idcg END AS ndcg_prod,
       CASE WHEN idcg = 0 THEN NULL ELSE dcg_c / idcg END AS ndcg_ctr,
       1.0 / fp AS rr_prod,
       1.0 / fc AS rr_ctr
FROM per_search
