-- Distinct rows that break no rule of the log.
SELECT DISTINCT *
FROM impressions
WHERE NOT coalesce(booked AND NOT coalesce(clicked, false), false)
  AND NOT coalesce(day <> ts // 86400, false)
  AND NOT coalesce(position < 1, false)
