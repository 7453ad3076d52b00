-- Explore click rate per position, overall and on pages with no click at a smaller position.
WITH rows AS (
    SELECT i.*,
           coalesce(max(CASE WHEN clicked THEN 1 ELSE 0 END) OVER (
               PARTITION BY search_id ORDER BY position
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 AS above
    FROM impressions i
    WHERE is_explore
)
SELECT position,
       count(clicked) AS rows,
       avg(CAST(clicked AS DOUBLE)) AS ctr,
       count(clicked) FILTER (WHERE NOT above) AS rows_no_click_above,
       avg(CAST(clicked AS DOUBLE)) FILTER (WHERE NOT above) AS ctr_no_click_above,
       CASE WHEN avg(CAST(clicked AS DOUBLE)) IS NULL OR avg(CAST(clicked AS DOUBLE)) = 0 THEN NULL
            ELSE avg(CAST(clicked AS DOUBLE)) FILTER (WHERE NOT above) / avg(CAST(clicked AS DOUBLE)) END AS lift
FROM rows
GROUP BY position
ORDER BY position
