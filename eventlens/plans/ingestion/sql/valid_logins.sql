SELECT seq, numbers[1] AS user_id, texts[2] AS ip, texts[3] AS event_type, ts
FROM ${checked_comma_lines}
WHERE feed = 'login_lines' AND reason IS NULL
