-- Logged versus expected click and booking rates per traffic type and position.
WITH p AS (
    SELECT is_explore, position, clicked, booked,
           pow(CAST(position AS DOUBLE), -0.65) * (1.0 / (1.0 + exp(-(1.5 * true_relevance - 1.2)))) AS p_click,
           1.0 / (1.0 + exp(-(true_relevance - 2.2))) AS p_book_given_click
    FROM impressions
    WHERE is_explore IS NOT NULL AND true_relevance IS NOT NULL
)
SELECT is_explore, position, count(*) AS rows,
       avg(p_click) AS expected_ctr,
       avg(CAST(clicked AS DOUBLE)) AS logged_ctr,
       avg(p_click * p_book_given_click) AS expected_book_rate,
       avg(CAST(booked AS DOUBLE)) AS logged_book_rate
FROM p
GROUP BY is_explore, position
ORDER BY is_explore, position
