WITH RECURSIVE moves AS (
    SELECT page AS source, lead(page) OVER visit AS target
    FROM ${page_requests}
    WHERE ip IS NOT NULL
    WINDOW visit AS (PARTITION BY ip ORDER BY ts, seq)
    QUALIFY target <> source AND lead(ts) OVER visit <= ts + INTERVAL 30 MINUTE
), shares AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM moves
    GROUP BY source, target
), nodes AS MATERIALIZED (
    SELECT page, page NOT IN (SELECT source FROM shares) AS dead_end, count(*) OVER () AS n
    FROM (SELECT source AS page FROM shares UNION SELECT target FROM shares)
), scores AS (
    SELECT 0 AS pass, page, dead_end, 1 / n AS score FROM nodes
    UNION ALL
    SELECT pass + 1, page, dead_end, 0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(spread, 0) / n)
    FROM (SELECT pass, sum(score) FILTER (dead_end) AS spread FROM scores WHERE pass < 20 GROUP BY pass), nodes
    LEFT JOIN (
        SELECT target AS page, sum(score * share) AS received
        FROM scores JOIN shares ON source = scores.page
        GROUP BY target
    ) USING (page)
)
SELECT page, score FROM scores WHERE pass = 20
