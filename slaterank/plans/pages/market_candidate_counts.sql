-- Searches, listings and candidate pairs per market, with each market's share of pairs.
WITH s AS (
    SELECT city_id, count(DISTINCT search_id) AS searches FROM searches GROUP BY city_id
), l AS (
    SELECT city_id, count(item_id) AS listings FROM listings GROUP BY city_id
), m AS (
    SELECT coalesce(s.city_id, l.city_id) AS city_id,
           coalesce(s.searches, 0) AS searches,
           coalesce(l.listings, 0) AS listings,
           coalesce(s.searches, 0) * coalesce(l.listings, 0) AS pairs
    FROM s FULL JOIN l ON l.city_id = s.city_id
)
SELECT city_id, searches, listings, pairs,
       CASE WHEN sum(pairs) OVER () = 0 THEN 0.0 ELSE CAST(pairs AS DOUBLE) / sum(pairs) OVER () END AS share_of_pairs
FROM m
