SELECT date_trunc('hour', ts) AS window_start, ip, count(*) AS excessive_requests,
    min(ts) AS first_ts, max(ts) AS last_ts, max(recent) AS peak_load
FROM (
    SELECT ip, ts,
        count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN INTERVAL 59 SECOND PRECEDING AND CURRENT ROW)
            AS recent
    FROM ${valid_requests}
    WHERE ip IS NOT NULL
)
WHERE recent > 50
GROUP BY ALL
