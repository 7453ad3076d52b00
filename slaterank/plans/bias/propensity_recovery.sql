-- Training-day propensity curve against a fitted power law position^-eta.
WITH per_pos AS (
    SELECT position, avg(CAST(clicked AS DOUBLE)) AS ctr
    FROM impressions WHERE day < 24 AND is_explore GROUP BY position
), curve AS (
    SELECT p.position,
           CASE WHEN p.ctr IS NULL THEN 1.0 ELSE least(p.ctr / f.ctr, 1.0) END AS propensity
    FROM per_pos p, (SELECT ctr FROM per_pos WHERE position = 1) f
), fit AS (
    SELECT CASE WHEN count(*) = 0 OR sum(ln(position) * ln(position)) = 0 THEN NULL
                ELSE sum(ln(position) * -ln(propensity)) / sum(ln(position) * ln(position)) END AS eta
    FROM curve WHERE position >= 2 AND propensity > 0
)
SELECT position, propensity, eta,
       pow(CAST(position AS DOUBLE), -eta) AS fitted,
       propensity - pow(CAST(position AS DOUBLE), -eta) AS error
FROM curve, fit
ORDER BY position
