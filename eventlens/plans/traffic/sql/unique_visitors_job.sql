SELECT date_trunc('hour', ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT user_id) AS uv
FROM ${valid_behavior}
WHERE behavior = 'pv'
GROUP BY window_start
