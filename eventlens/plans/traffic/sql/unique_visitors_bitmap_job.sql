WITH visits AS ${valid_behavior}
SELECT date_trunc('hour', ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT slot) AS uv
FROM ${visitor_slots}
GROUP BY window_start
