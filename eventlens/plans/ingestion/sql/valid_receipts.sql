SELECT seq, texts[1] AS tx_id, texts[2] AS pay_channel, ts
FROM ${checked_comma_lines}
WHERE feed = 'receipt_lines' AND reason IS NULL
