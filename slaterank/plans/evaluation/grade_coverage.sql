-- Per day: searches, unjudged searches, and searches NDCG and MRR can score.
WITH per_search AS (
    SELECT day, search_id, count(*) AS n, count(grade) AS graded, max(grade) AS top
    FROM impressions GROUP BY day, search_id
)
SELECT day, count(*) AS searches,
       count(*) FILTER (WHERE graded = 0) AS unjudged,
       count(*) FILTER (WHERE top > 0) AS ndcg_eligible,
       count(*) FILTER (WHERE top = 2) AS mrr_eligible,
       CAST(sum(n) AS DOUBLE) / count(*) AS mean_page_size
FROM per_search
GROUP BY day
ORDER BY day
