SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (latest = window_start) AS on_time_pv,
    count(*) FILTER (latest > window_start) AS late_pv
FROM (
    SELECT date_trunc('hour', ts) AS window_start, max(window_start) OVER (ORDER BY seq) AS latest
    FROM ${valid_behavior}
    WHERE behavior = 'pv'
)
GROUP BY window_start
