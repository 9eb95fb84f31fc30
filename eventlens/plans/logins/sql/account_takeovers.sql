WITH attempts AS (SELECT * FROM ${stored_logins} WHERE event_type IN ('fail', 'success')), suspects AS (
    SELECT seq, user_id, ip, ts
    FROM attempts
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, seq)
    QUALIFY event_type = 'success' AND lag(ts, 3) OVER history >= ts - INTERVAL 60 SECOND
        AND count(*) FILTER (event_type = 'fail') OVER (history ROWS 3 PRECEDING) = 3
)
SELECT *,
    NOT EXISTS (
        FROM attempts AS earlier
        WHERE earlier.event_type = 'success' AND earlier.user_id = suspects.user_id AND earlier.ip = suspects.ip
            AND (earlier.ts, earlier.seq) < (suspects.ts, suspects.seq)
    ) AS new_address,
    (
        SELECT count(*) FROM behavior_events AS buys
        WHERE behavior = 'buy' AND buys.user_id = suspects.user_id
            AND buys.ts::TIMESTAMP >= suspects.ts AND buys.ts::TIMESTAMP < suspects.ts + INTERVAL 1 HOUR
    ) AS purchases
FROM suspects
