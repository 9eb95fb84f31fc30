SELECT seq, texts[1] AS ip, ts, texts[6] AS method, texts[7] AS url
FROM ${checked_access_lines}
WHERE reason IS NULL
