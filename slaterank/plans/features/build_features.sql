-- The five model features on every row.
WITH stats AS (
    SELECT item_id,
           (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr,
           (count(*) FILTER (WHERE booked) + 1.0) / (count(*) + 80.0) AS item_book_rate
    FROM impressions WHERE day < 24 GROUP BY item_id
), per_second AS (
    SELECT user_id, ts, count(*) AS n, count(*) FILTER (WHERE clicked) AS c
    FROM impressions GROUP BY user_id, ts
), running AS (
    SELECT user_id, ts, sum(n) OVER w - n AS prior_n, sum(c) OVER w - c AS prior_c
    FROM per_second
    WINDOW w AS (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), paged AS (
    SELECT *,
           percent_rank() OVER (PARTITION BY search_id ORDER BY price ASC NULLS FIRST) AS price_rank,
           avg(price) OVER (PARTITION BY search_id) AS mean_price
    FROM impressions
)
SELECT p.search_id, p.user_id, p.item_id, p.day,
       coalesce(s.item_ctr, 0.05) AS item_ctr,
       coalesce(s.item_book_rate, 0.0125) AS item_book_rate,
       (r.prior_c + 1.0) / (r.prior_n + 20.0) AS user_prior_ctr,
       p.price_rank,
       CASE WHEN p.price IS NULL OR p.mean_price IS NULL THEN NULL
            WHEN p.mean_price = 0 THEN 1.0
            ELSE p.price / p.mean_price END AS price_ratio_search
FROM paged p
LEFT JOIN stats s ON s.item_id = p.item_id
JOIN running r ON r.user_id = p.user_id AND r.ts = p.ts
