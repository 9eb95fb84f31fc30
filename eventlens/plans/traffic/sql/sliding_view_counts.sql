-- Counts the rows of a table `views`.
SELECT window_end - INTERVAL 10 MINUTE AS window_start, window_end, count(*) AS pv
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(5 * step) AS window_end
    FROM views, generate_series(1, 120) AS steps (step)
)
GROUP BY window_end
