SELECT feed, seq, line, reason FROM ${checked_comma_lines} WHERE reason IS NOT NULL
UNION ALL
SELECT feed, seq, line, reason FROM ${checked_access_lines} WHERE reason IS NOT NULL
