SELECT seq, numbers[1] AS user_id, numbers[2] AS ad_id, texts[3] AS province, texts[4] AS city, ts
FROM ${checked_comma_lines}
WHERE feed = 'ad_click_lines' AND reason IS NULL
