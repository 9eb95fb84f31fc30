WITH flagged AS (
    SELECT user_id, behavior, seq, ts::TIMESTAMP AS ts,
        coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) + INTERVAL 30 MINUTE, true) AS begins
    FROM behavior_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
    count(*) FILTER (behavior = 'pv') AS page_views,
    count(*) FILTER (behavior = 'buy') AS purchases
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM flagged)
GROUP BY user_id, visit
