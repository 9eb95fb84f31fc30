SELECT user_id, lag(seq) OVER trail AS from_seq, seq AS to_seq,
    lag(province) OVER trail AS from_province, province AS to_province,
    lag(ts::TIMESTAMP) OVER trail AS from_ts, ts::TIMESTAMP AS to_ts
FROM ad_clicks
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND province <> ''
WINDOW trail AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY from_province <> to_province AND to_ts < from_ts + INTERVAL 10 MINUTE
