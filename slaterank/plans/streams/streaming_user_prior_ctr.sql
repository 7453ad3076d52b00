-- User prior click rate over strictly earlier seconds, on distinct rows.
WITH d AS (SELECT DISTINCT * FROM impressions), per_second AS (
    SELECT user_id, ts, count(*) AS n, count(*) FILTER (WHERE clicked) AS c
    FROM d GROUP BY user_id, ts
), running AS (
    SELECT user_id, ts, sum(n) OVER w - n AS prior_n, sum(c) OVER w - c AS prior_c
    FROM per_second
    WINDOW w AS (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT d.search_id, d.item_id, d.user_id, d.ts, (r.prior_c + 1.0) / (r.prior_n + 20.0) AS user_prior_ctr
FROM d JOIN running r ON r.user_id = d.user_id AND r.ts = d.ts
