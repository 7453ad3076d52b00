-- Training-day propensity per position with a 95% delta-method interval.
WITH per_pos AS (
    SELECT position, count(*) AS impressions, count(clicked) AS known,
           count(*) FILTER (WHERE clicked) AS clicks,
           CASE WHEN count(clicked) = 0 THEN NULL
                ELSE CAST(count(*) FILTER (WHERE clicked) AS DOUBLE) / count(clicked) END AS ctr
    FROM impressions WHERE day < 24 AND is_explore GROUP BY position
), first_pos AS (
    SELECT ctr AS ctr_1, known AS known_1 FROM per_pos WHERE position = 1
), est AS (
    SELECT p.position, p.impressions, p.known, p.clicks,
           CASE WHEN f.ctr_1 IS NULL OR f.ctr_1 = 0 THEN NULL ELSE p.ctr / f.ctr_1 END AS propensity,
           CASE WHEN p.position = 1 AND f.ctr_1 > 0 THEN 0.0
                WHEN p.ctr > 0 AND f.ctr_1 > 0
                THEN (p.ctr / f.ctr_1) * sqrt((1 - p.ctr) / (p.ctr * p.known) + (1 - f.ctr_1) / (f.ctr_1 * f.known_1))
           END AS std_error
    FROM per_pos p LEFT JOIN first_pos f ON true
)
SELECT position, impressions, known, clicks, propensity, std_error,
       propensity - 1.96 * std_error AS lower,
       propensity + 1.96 * std_error AS upper
FROM est
ORDER BY position
