-- Per market: pages, pages shorter than 20, mean depth, and how deep clicks go.
WITH per_page AS (
    SELECT city_id, search_id, max(position) AS depth,
           count(*) FILTER (WHERE clicked) AS clicks,
           max(position) FILTER (WHERE clicked) AS deepest,
           count(*) FILTER (WHERE clicked AND position > 10) AS deep
    FROM impressions GROUP BY city_id, search_id
)
SELECT city_id, count(*) AS pages,
       count(*) FILTER (WHERE depth < 20) AS short_pages,
       avg(depth) AS mean_page_depth,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       max(deepest) AS deepest_click,
       CASE WHEN sum(clicks) = 0 THEN NULL ELSE CAST(sum(deep) AS DOUBLE) / sum(clicks) END AS deep_click_share
FROM per_page
GROUP BY city_id
