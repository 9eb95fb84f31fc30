SELECT feed,
    count(seq) AS total_rows,
    count(seq) - count(ts) AS untimed_rows,
    count(seq) FILTER (ts IS NULL OR list_count(required) < len(required)) AS incomplete_rows,
    count(seq) - count(DISTINCT (ts, required, optional)) FILTER (seq IS NOT NULL) AS resent_rows,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM (VALUES ('behavior_events'), ('ad_clicks'), ('login_events'), ('order_events'), ('receipts')) AS feeds (feed)
LEFT JOIN ${history_rows} USING (feed)
GROUP BY feed
