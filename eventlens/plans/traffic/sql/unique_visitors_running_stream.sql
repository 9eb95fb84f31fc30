WITH visits AS ${valid_behavior}, slots AS MATERIALIZED (
    SELECT DISTINCT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
        date_trunc('minute', ts) AS minute_start, slot
    FROM ${visitor_slots}
)
SELECT window_end, reported.minute_start, count(DISTINCT slot) AS uv
FROM (SELECT DISTINCT window_end, minute_start FROM slots) AS reported
JOIN slots USING (window_end)
WHERE slots.minute_start <= reported.minute_start
GROUP BY ALL
