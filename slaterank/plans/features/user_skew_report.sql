-- The twenty users with the most rows, their distinct seconds and largest one-day block.
WITH per_second AS (
    SELECT user_id, ts, count(*) AS n FROM impressions GROUP BY user_id, ts
), per_block AS (
    SELECT user_id, floor(ts / 86400) AS block, sum(n) AS rows, count(*) AS seconds
    FROM per_second GROUP BY user_id, floor(ts / 86400)
), per_user AS (
    SELECT user_id, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(seconds) AS BIGINT) AS seconds,
           count(*) AS days, CAST(max(seconds) AS BIGINT) AS largest_block_seconds
    FROM per_block GROUP BY user_id
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id ASC) AS INTEGER) AS user_rank,
           user_id, rows, CAST(rows AS DOUBLE) / sum(rows) OVER () AS share,
           seconds, days, largest_block_seconds
    FROM per_user
)
SELECT * FROM ranked WHERE user_rank <= 20
