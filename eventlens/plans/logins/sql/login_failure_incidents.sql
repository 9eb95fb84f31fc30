WITH logins AS ${stored_logins}, chained AS (
    SELECT *, sum((last_seq IS NULL)::INT) OVER (PARTITION BY user_id ORDER BY ts, seq) AS incident
    FROM logins LEFT JOIN (SELECT last_seq FROM ${failure_pairs}) ON last_seq = seq
)
SELECT user_id, first(seq ORDER BY ts, seq) AS first_seq, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS failures, count(DISTINCT nullif(ip, '')) AS addresses
FROM chained
GROUP BY user_id, incident
HAVING count(*) >= 2
