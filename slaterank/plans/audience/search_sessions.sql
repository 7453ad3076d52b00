WITH requests AS (
    SELECT DISTINCT search_id, user_id, city_id, ts FROM searches
),
shown AS (
    SELECT search_id, item_id, bool_or(coalesce(clicked, false)) AS clicked, bool_or(coalesce(booked, false)) AS booked
    FROM impressions GROUP BY ALL
),
pages AS (
    SELECT search_id, count(*) AS impressions, count(*) FILTER (clicked) AS clicks, count(*) FILTER (booked) AS bookings
    FROM shown GROUP BY search_id
),
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, search_id) > 1800, true) AS opens FROM requests
),
numbered AS (
    SELECT *, sum(opens::int) OVER (PARTITION BY user_id ORDER BY ts, search_id) AS session FROM marked
)
SELECT
    user_id,
    min(ts) AS start_ts,
    max(ts) AS end_ts,
    count(*) AS searches,
    count(DISTINCT city_id) AS markets,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(bookings), 0)::BIGINT AS bookings,
    min(ts) FILTER (clicks > 0) - min(ts) AS seconds_to_click
FROM numbered LEFT JOIN pages USING (search_id)
GROUP BY user_id, session
