-- Smoothed item rates over distinct training-day rows.
SELECT item_id,
       (count(*) FILTER (WHERE clicked) + 2.0) / (count(*) + 40.0) AS item_ctr,
       (count(*) FILTER (WHERE booked) + 1.0) / (count(*) + 80.0) AS item_book_rate
FROM (SELECT DISTINCT * FROM impressions)
WHERE day < 24
GROUP BY item_id
