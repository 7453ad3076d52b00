-- Every listing of each search's market.
WITH s AS (SELECT DISTINCT search_id, user_id, city_id FROM searches)
SELECT s.search_id, s.user_id, s.city_id, l.item_id, l.price, l.quality
FROM s JOIN listings l ON l.city_id = s.city_id
