-- Smoothed click rate of the row's user over strictly earlier seconds.
WITH per_second AS (
    SELECT user_id, ts, count(*) AS n, count(*) FILTER (WHERE clicked) AS c
    FROM impressions GROUP BY user_id, ts
), running AS (
    SELECT user_id, ts,
           sum(n) OVER w - n AS prior_n,
           sum(c) OVER w - c AS prior_c
    FROM per_second
    WINDOW w AS (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT i.search_id, i.user_id, i.item_id, i.ts,
       (r.prior_c + 1.0) / (r.prior_n + 20.0) AS user_prior_ctr
FROM impressions i JOIN running r ON r.user_id = i.user_id AND r.ts = i.ts
