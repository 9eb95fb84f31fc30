SELECT seq, numbers[1] AS order_id, texts[2] AS event_type, texts[3] AS tx_id, ts
FROM ${checked_comma_lines}
WHERE feed = 'order_lines' AND reason IS NULL
