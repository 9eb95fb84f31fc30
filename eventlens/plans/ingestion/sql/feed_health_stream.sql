WITH lines AS (
    SELECT feed, seq, CASE WHEN reason IS NULL THEN ts END AS ts FROM ${checked_comma_lines}
    UNION ALL
    SELECT feed, seq, CASE WHEN reason IS NULL THEN ts END FROM ${checked_access_lines}
), clocked AS (
    SELECT feed, ts, coalesce(max(ts) OVER (PARTITION BY feed ORDER BY seq), TIMESTAMP '1970-01-01') AS clock,
        CASE feed WHEN 'behavior_lines' THEN 1 WHEN 'access_lines' THEN 1 WHEN 'login_lines' THEN 6
            WHEN 'order_lines' THEN 5 ELSE 0 END AS allowed
    FROM lines
)
SELECT feed, date_trunc('minute', clock) AS minute_start, count(*) AS line_count,
    count(*) FILTER (ts IS NULL) AS invalid_lines,
    count(*) FILTER (date_diff('second', ts, clock) > allowed) AS late_lines,
    max(date_diff('second', ts, clock)) AS max_lag_s
FROM clocked
GROUP BY ALL
