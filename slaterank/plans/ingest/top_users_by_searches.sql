-- The twenty users with the most requests, their share and requests sharing a second.
WITH s AS (SELECT DISTINCT search_id, user_id, ts FROM searches), per_second AS (
    SELECT user_id, ts, count(*) AS n FROM s GROUP BY user_id, ts
), per_user AS (
    SELECT user_id, sum(n) AS requests, sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS same_second
    FROM per_second GROUP BY user_id
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_id ASC) AS INTEGER) AS user_rank,
           user_id, CAST(requests AS BIGINT) AS requests,
           CAST(requests AS DOUBLE) / sum(requests) OVER () AS share,
           CAST(same_second AS BIGINT) AS same_second
    FROM per_user
)
SELECT * FROM ranked WHERE user_rank <= 20
