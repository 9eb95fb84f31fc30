SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, count(DISTINCT user_id) AS uv
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * step) AS window_end, user_id
    FROM ${stored_views}, generate_series(1, 12) AS steps (step)
    WHERE user_id IS NOT NULL
)
GROUP BY window_end
