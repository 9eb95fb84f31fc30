SELECT date_trunc('hour', ts) AS window_start, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM (
    SELECT user_id, ts FROM ${stored_views}
    UNION ALL
    SELECT user_id, ts FROM ${valid_behavior} WHERE behavior = 'pv'
)
GROUP BY ALL
