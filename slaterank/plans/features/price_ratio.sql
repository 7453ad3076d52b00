-- Price over the page's mean non-null price; 1 when the mean is 0.
WITH m AS (
    SELECT *, avg(price) OVER (PARTITION BY search_id) AS mean_price FROM impressions
)
SELECT search_id, item_id, price,
       CASE WHEN price IS NULL OR mean_price IS NULL THEN NULL
            WHEN mean_price = 0 THEN 1.0
            ELSE price / mean_price END AS price_ratio_search
FROM m
