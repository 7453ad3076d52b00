-- Explore propensity per position within bands of market size.
WITH sizes AS (
    SELECT city_id, count(*) AS size FROM listings GROUP BY city_id
), banded AS (
    SELECT CASE WHEN coalesce(s.size, 0) < 20 THEN 'under 20'
                WHEN s.size < 100 THEN '20 to 99' ELSE '100 and more' END AS size_band,
           i.position, i.clicked
    FROM impressions i LEFT JOIN sizes s ON s.city_id = i.city_id
    WHERE i.day < 24 AND i.is_explore
), rates AS (
    SELECT size_band, position, avg(CAST(clicked AS DOUBLE)) AS ctr, count(*) AS impressions
    FROM banded GROUP BY size_band, position
)
SELECT r.size_band, r.position,
       CASE WHEN r.ctr IS NULL THEN 1.0 ELSE least(r.ctr / f.ctr, 1.0) END AS propensity,
       r.impressions
FROM rates r JOIN rates f ON f.size_band = r.size_band AND f.position = 1
WHERE f.ctr > 0
