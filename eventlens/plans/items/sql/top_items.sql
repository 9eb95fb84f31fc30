-- Ranks the rows of a table `views`.
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank, item_id, cnt
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * step) AS window_end, item_id, count(*) AS cnt
    FROM views, generate_series(1, 12) AS steps (step)
    GROUP BY ALL
)
QUALIFY rank <= 3
