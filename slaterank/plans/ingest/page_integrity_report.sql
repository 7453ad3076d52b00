-- Pages breaking a rule: position gaps or repeats, mixed search attributes, booking without click.
WITH d AS (SELECT DISTINCT * FROM impressions), per_page AS (
    SELECT search_id,
           count(*) AS rows,
           max(position) AS max_position,
           count(DISTINCT position) AS positions,
           count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) > 1
           OR count(DISTINCT city_id) + max(CASE WHEN city_id IS NULL THEN 1 ELSE 0 END) > 1
           OR count(DISTINCT day) + max(CASE WHEN day IS NULL THEN 1 ELSE 0 END) > 1
           OR count(DISTINCT ts) + max(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) > 1
           OR count(DISTINCT is_explore) + max(CASE WHEN is_explore IS NULL THEN 1 ELSE 0 END) > 1 AS mixed,
           bool_or(coalesce(booked AND NOT coalesce(clicked, false), false)) AS book_without_click
    FROM d GROUP BY search_id
)
SELECT search_id, rows, max_position,
       max_position <> rows OR positions < rows AS gap,
       mixed, book_without_click
FROM per_page
WHERE max_position <> rows OR positions < rows OR mixed OR book_without_click
