-- Mean reciprocal rank of the first grade-2 row under prod_score, held-out days.
WITH ranked AS (
    SELECT search_id, grade,
           row_number() OVER (PARTITION BY search_id ORDER BY prod_score DESC NULLS LAST, item_id ASC) AS r
    FROM impressions WHERE day >= 24
), first_hit AS (
    SELECT search_id, min(r) AS r FROM ranked WHERE grade = 2 GROUP BY search_id
)
SELECT coalesce(avg(1.0 / r), 'NaN'::DOUBLE) AS mrr, count(*) AS searches FROM first_hit
