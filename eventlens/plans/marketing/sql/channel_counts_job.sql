SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, behavior, channel, count(*) AS cnt
FROM (
    SELECT time_bucket(INTERVAL 10 SECOND, ts) + to_seconds(10 * step) AS window_end, behavior, channel
    FROM ${timed_promotions}, generate_series(1, 360) AS steps (step)
    WHERE behavior <> 'uninstall' AND channel IS NOT NULL
)
GROUP BY window_end, behavior, channel
