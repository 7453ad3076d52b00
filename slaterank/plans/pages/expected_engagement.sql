-- Expected clicks and bookings of each logged page under the examination model (eta 0.65).
WITH p AS (
    SELECT search_id, clicked, booked,
           pow(CAST(position AS DOUBLE), -0.65) * (1.0 / (1.0 + exp(-(1.5 * true_relevance - 1.2)))) AS p_click,
           1.0 / (1.0 + exp(-(true_relevance - 2.2))) AS p_book_given_click
    FROM impressions
)
SELECT search_id,
       coalesce(sum(p_click), 0.0) AS expected_clicks,
       coalesce(sum(p_click * p_book_given_click), 0.0) AS expected_bookings,
       count(*) FILTER (WHERE clicked) AS logged_clicks,
       count(*) FILTER (WHERE booked) AS logged_bookings
FROM p
GROUP BY search_id
