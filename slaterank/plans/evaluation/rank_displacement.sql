-- Per shown position: how far re-ranking by item_ctr moves rows on held-out days.
WITH stats AS (
    SELECT item_id, (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr
    FROM impressions WHERE day < 24 GROUP BY item_id
), ranked AS (
    SELECT i.position,
           row_number() OVER (PARTITION BY i.search_id ORDER BY coalesce(s.item_ctr, 0.05) DESC, i.item_id ASC) AS new_rank
    FROM impressions i LEFT JOIN stats s ON s.item_id = i.item_id
    WHERE i.day >= 24
)
SELECT position, count(*) AS rows, avg(new_rank) AS mean_new_rank,
       avg(abs(new_rank - position)) AS mean_abs_shift,
       avg(CASE WHEN position <= 3 AND new_rank <= 3 THEN 1.0 ELSE 0.0 END) AS kept_top3
FROM ranked
GROUP BY position
ORDER BY position
