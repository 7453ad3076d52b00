-- Rows and distinct searches before day 24 (train) and from day 24 (eval).
WITH sides AS (
    SELECT 'train' AS split, 1 AS ord
    UNION ALL
    SELECT 'eval', 2
)
SELECT s.split, count(i.day) AS rows, count(DISTINCT i.search_id) AS searches
FROM sides s
LEFT JOIN impressions i
       ON (s.split = 'train' AND i.day < 24) OR (s.split = 'eval' AND i.day >= 24)
GROUP BY s.split, s.ord
ORDER BY s.ord
