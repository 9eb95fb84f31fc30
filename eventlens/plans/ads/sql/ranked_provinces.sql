-- Ranks the accepted rows of a table `marked`.
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, province) AS rank, province, cnt
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(5 * step) AS window_end, province, count(*) AS cnt
    FROM marked, generate_series(1, 720) AS steps (step)
    WHERE status = 'accepted' AND province <> ''
    GROUP BY ALL
)
