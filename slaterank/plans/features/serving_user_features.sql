-- Each user's click rate over the whole log.
SELECT user_id,
       count(*) AS rows,
       count(*) FILTER (WHERE clicked) AS clicks,
       max(ts) AS last_ts,
       (count(*) FILTER (WHERE clicked) + 1.0) / (count(*) + 20.0) AS user_prior_ctr
FROM impressions
GROUP BY user_id
