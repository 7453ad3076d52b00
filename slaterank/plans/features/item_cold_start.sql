-- Item rates from day 0 on every row; listings without statistics are cold.
WITH stats AS (
    SELECT item_id,
           (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr,
           (count(*) FILTER (WHERE booked) + 1.0) / (count(*) + 80.0) AS item_book_rate
    FROM impressions WHERE day < 1 GROUP BY item_id
)
SELECT i.search_id, i.item_id, i.day,
       coalesce(s.item_ctr, 0.05) AS item_ctr,
       coalesce(s.item_book_rate, 0.0125) AS item_book_rate,
       s.item_id IS NULL AS cold
FROM impressions i LEFT JOIN stats s ON s.item_id = i.item_id
