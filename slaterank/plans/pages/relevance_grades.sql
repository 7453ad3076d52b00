-- Grade of every candidate by quality rank over the search's whole candidate set.
WITH s AS (SELECT DISTINCT search_id, city_id FROM searches), ranked AS (
    SELECT s.search_id, l.item_id,
           row_number() OVER (PARTITION BY s.search_id ORDER BY l.quality DESC NULLS LAST, l.item_id ASC) AS rel_rank
    FROM s JOIN listings l ON l.city_id = s.city_id
)
SELECT search_id, item_id, CAST(rel_rank AS INTEGER) AS rel_rank,
       CASE WHEN rel_rank <= 3 THEN 2 WHEN rel_rank <= 10 THEN 1 ELSE 0 END AS grade
FROM ranked
