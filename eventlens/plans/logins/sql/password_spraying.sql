SELECT date_trunc('minute', ts) + to_minutes(step) AS window_end, ip,
    count(DISTINCT user_id) AS accounts, count(*) AS failures
FROM ${stored_logins}, generate_series(1, 10) AS steps (step)
WHERE event_type = 'fail' AND ip <> ''
GROUP BY window_end, ip
HAVING accounts >= 10
