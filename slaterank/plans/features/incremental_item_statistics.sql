-- Per-listing rows, clicks, bookings and smoothed rates over days 0..23.
SELECT item_id,
       count(*) AS n,
       count(*) FILTER (WHERE clicked) AS clicks,
       count(*) FILTER (WHERE booked) AS bookings,
       (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr,
       (count(*) FILTER (WHERE booked) + 1.0) / (count(*) + 80.0) AS item_book_rate
FROM impressions
WHERE day < 24
GROUP BY item_id
