-- Price percentile within the page, cheapest first, null price first.
SELECT search_id, item_id, price,
       percent_rank() OVER (PARTITION BY search_id ORDER BY price ASC NULLS FIRST) AS price_rank
FROM impressions
