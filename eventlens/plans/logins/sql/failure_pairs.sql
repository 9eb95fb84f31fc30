-- Finds the pairs in a table `logins`.
SELECT user_id, lag(seq) OVER history AS first_seq, seq AS last_seq, lag(ts) OVER history AS first_ts, ts AS last_ts
FROM logins
WINDOW history AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY event_type = 'fail' AND lag(event_type) OVER history = 'fail' AND ts < first_ts + INTERVAL 2 SECOND
