-- NDCG@10 and MRR of prod_score, item_ctr and true_relevance on held-out days.
WITH stats AS (
    SELECT item_id, (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr
    FROM impressions WHERE day < 24 GROUP BY item_id
), rows AS (
    SELECT i.search_id, i.item_id, i.grade, i.prod_score, i.true_relevance,
           coalesce(s.item_ctr, 0.05) AS item_ctr
    FROM impressions i LEFT JOIN stats s ON s.item_id = i.item_id
    WHERE i.day >= 24
), full_rows AS (
    SELECT r.search_id, r.item_id, r.grade, o.ordering,
           CASE o.ordering WHEN 'prod_score' THEN r.prod_score WHEN 'item_ctr' THEN r.item_ctr ELSE r.true_relevance END AS score
    FROM rows r, (SELECT unnest(['prod_score', 'item_ctr', 'true_relevance']) AS ordering) o
), ranked AS (
    SELECT ordering, search_id, grade,
           row_number() OVER (PARTITION BY ordering, search_id ORDER BY score DESC NULLS LAST, item_id ASC) AS r,
           row_number() OVER (PARTITION BY ordering, search_id ORDER BY grade DESC NULLS LAST, item_id ASC) AS ir
    FROM full_rows
), per_search AS (
    SELECT ordering, search_id,
           sum(CASE WHEN r <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(r + 1.0) ELSE 0.0 END) AS dcg,
           sum(CASE WHEN ir <= 10 AND grade IS NOT NULL THEN (pow(2.0, grade) - 1) / log2(ir + 1.0) ELSE 0.0 END) AS idcg,
           min(r) FILTER (WHERE grade = 2) AS first_r
    FROM ranked GROUP BY ordering, search_id
)
SELECT ordering,
       coalesce(avg(dcg / idcg) FILTER (WHERE idcg > 0), 'NaN'::DOUBLE) AS ndcg_at_10,
       coalesce(avg(1.0 / first_r), 'NaN'::DOUBLE) AS mrr,
       count(*) FILTER (WHERE idcg > 0) AS ndcg_searches,
       count(first_r) AS mrr_searches
FROM per_search
GROUP BY ordering
