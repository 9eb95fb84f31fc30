SELECT page, count(*) AS requests,
    count(*) FILTER (enters) AS entries,
    count(*) FILTER (leaves) AS exits,
    count(*) FILTER (enters AND leaves) AS bounces,
    bounces / nullif(entries, 0) AS bounce_rate
FROM (
    SELECT page,
        coalesce(lag(ts) OVER visit < ts - INTERVAL 30 MINUTE, true) AS enters,
        coalesce(lead(ts) OVER visit > ts + INTERVAL 30 MINUTE, true) AS leaves
    FROM ${page_requests}
    WHERE ip IS NOT NULL
    WINDOW visit AS (PARTITION BY ip ORDER BY ts, seq)
)
GROUP BY page
