-- Decides the creates in a table `order_log`.
SELECT creates.seq AS create_seq, creates.order_id, creates.ts AS create_ts, min(pays.ts) AS pay_ts,
    CASE WHEN min(pays.ts) IS NULL THEN 'timeout' ELSE 'success' END AS status
FROM (FROM order_log WHERE event_type = 'create') AS creates
LEFT JOIN (FROM order_log WHERE event_type = 'pay') AS pays
    ON pays.order_id = creates.order_id AND pays.ts >= creates.ts AND pays.ts < creates.ts + INTERVAL 15 MINUTE
GROUP BY ALL
