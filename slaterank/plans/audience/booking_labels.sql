WITH log AS (
    SELECT DISTINCT * FROM impressions
),
labelled AS (
    SELECT c.search_id, c.item_id, c.user_id, c.ts, min(b.ts) - c.ts AS wait
    FROM log c
    LEFT JOIN log b ON b.booked AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts BETWEEN c.ts AND c.ts + 604800
    WHERE c.clicked
    GROUP BY c.search_id, c.item_id, c.user_id, c.ts
)
SELECT
    search_id,
    item_id,
    user_id,
    ts,
    CASE WHEN wait IS NOT NULL THEN true WHEN ts + 604800 <= (SELECT max(ts) FROM log) THEN false END AS booked_in_week,
    wait AS seconds_to_booking
FROM labelled
