-- Propensities from listings that ranked traffic shows at neighbouring positions.
WITH ranked AS (
    SELECT * FROM impressions WHERE day < 24 AND NOT is_explore
), cells AS (
    SELECT item_id, position, count(*) AS n, count(*) FILTER (WHERE clicked) AS clicks
    FROM ranked WHERE clicked IS NOT NULL GROUP BY item_id, position
), steps AS (
    SELECT q.position, count(*) AS shared,
           sum(q.clicks * p.n / (p.n + q.n)) / nullif(sum(p.clicks * q.n / (p.n + q.n)), 0) AS step
    FROM cells p JOIN cells q ON q.item_id = p.item_id AND q.position = p.position + 1
    GROUP BY q.position
), positions AS (
    SELECT position, count(*) AS impressions FROM ranked GROUP BY position
), slots AS (
    SELECT unnest(range(1, (SELECT max(position) FROM positions) + 1)) AS position
), chained AS (
    SELECT s.position,
           CASE WHEN bool_and(s.position = 1 OR t.step IS NOT NULL) OVER w
                THEN product(CASE WHEN s.position = 1 THEN 1 ELSE t.step END) OVER w END AS chain
    FROM slots s LEFT JOIN steps t ON t.position = s.position
    WINDOW w AS (ORDER BY s.position ROWS UNBOUNDED PRECEDING)
), explored AS (
    SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr
    FROM impressions WHERE day < 24 AND is_explore GROUP BY position
)
SELECT p.position,
       CASE WHEN c.chain IS NOT NULL THEN least(c.chain, 1.0) END AS propensity,
       p.impressions,
       coalesce(t.shared, 0) AS shared_listings,
       CASE WHEN f.ctr > 0 AND e.position IS NOT NULL
            THEN CASE WHEN e.ctr IS NULL THEN 1.0 ELSE least(e.ctr / f.ctr, 1.0) END END AS explore_propensity
FROM positions p
LEFT JOIN chained c ON c.position = p.position
LEFT JOIN steps t ON t.position = p.position
LEFT JOIN explored e ON e.position = p.position
LEFT JOIN explored f ON f.position = 1
