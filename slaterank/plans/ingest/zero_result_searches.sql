-- Per request day: requests, requests with and without a page, and orphan pages.
WITH req AS (SELECT DISTINCT search_id, day FROM searches),
pages AS (SELECT DISTINCT search_id, day FROM impressions),
per_day AS (
    SELECT r.day, count(DISTINCT r.search_id) AS requests,
           count(DISTINCT r.search_id) FILTER (WHERE r.search_id IN (SELECT search_id FROM pages)) AS with_page
    FROM req r GROUP BY r.day
), orphans AS (
    SELECT day, count(DISTINCT search_id) AS orphan_pages
    FROM pages WHERE search_id NOT IN (SELECT search_id FROM req)
    GROUP BY day
)
SELECT d.day, d.requests, d.with_page, d.requests - d.with_page AS no_page,
       CAST(d.requests - d.with_page AS DOUBLE) / d.requests AS no_page_share,
       coalesce(o.orphan_pages, 0) AS orphan_pages
FROM per_day d LEFT JOIN orphans o ON o.day = d.day
ORDER BY d.day
