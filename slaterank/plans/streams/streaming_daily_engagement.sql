-- Daily searches, impressions, clicks and bookings over distinct rows.
SELECT day,
       count(DISTINCT search_id) AS searches,
       count(*) AS impressions,
       count(*) FILTER (WHERE clicked) AS clicks,
       count(*) FILTER (WHERE booked) AS bookings,
       CAST(count(*) FILTER (WHERE clicked) AS DOUBLE) / count(*) AS ctr
FROM (SELECT DISTINCT * FROM impressions)
GROUP BY day
ORDER BY day
