-- Rank within the page by prod_score descending (NaN first, null last), then item_id.
SELECT search_id, item_id, position, prod_score,
       CAST(row_number() OVER (PARTITION BY search_id ORDER BY prod_score DESC NULLS LAST, item_id ASC) AS INTEGER) AS new_rank
FROM impressions
