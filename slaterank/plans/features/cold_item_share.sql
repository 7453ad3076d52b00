-- Per evaluation day, rows and distinct listings never seen before day 24.
WITH seen AS (SELECT DISTINCT item_id FROM impressions WHERE day < 24)
SELECT i.day,
       count(*) AS rows,
       count(*) FILTER (WHERE s.item_id IS NULL) AS cold_rows,
       count(DISTINCT i.item_id) FILTER (WHERE s.item_id IS NULL) AS cold_items,
       CAST(count(*) FILTER (WHERE s.item_id IS NULL) AS DOUBLE) / count(*) AS cold_share
FROM impressions i LEFT JOIN seen s ON s.item_id = i.item_id
WHERE i.day >= 24
GROUP BY i.day
ORDER BY i.day
