-- Ten listings with the highest training-day click rate per market.
WITH stats AS (
    SELECT item_id,
           (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr,
           (count(*) FILTER (WHERE booked) + 1.0) / (count(*) + 80.0) AS item_book_rate
    FROM impressions WHERE day < 24 GROUP BY item_id
), ranked AS (
    SELECT l.city_id,
           row_number() OVER (PARTITION BY l.city_id ORDER BY s.item_ctr DESC, s.item_id ASC) AS item_rank,
           s.item_id, s.item_ctr, s.item_book_rate, l.title
    FROM stats s JOIN listings l ON l.item_id = s.item_id
)
SELECT * FROM ranked WHERE item_rank <= 10
