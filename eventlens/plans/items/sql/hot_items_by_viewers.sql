SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY viewers DESC, item_id) AS rank,
    item_id, viewers
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * step) AS window_end, item_id,
        count(DISTINCT user_id) AS viewers
    FROM ${stored_views}, generate_series(1, 12) AS steps (step)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 3
