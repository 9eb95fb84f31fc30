SELECT date_trunc('hour', ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS pv
FROM ${valid_behavior}
WHERE behavior = 'pv'
GROUP BY window_start
