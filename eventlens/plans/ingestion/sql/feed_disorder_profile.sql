WITH lags AS (
    SELECT feed,
        CASE feed WHEN 'behavior_events' THEN 1 WHEN 'login_events' THEN 6 WHEN 'order_events' THEN 5 ELSE 0
        END::BIGINT AS delay_s,
        (max(epoch_us(ts)) OVER (PARTITION BY feed ORDER BY seq) - epoch_us(ts)) // 1000000 AS lag_s
    FROM ${history_rows}
    WHERE ts IS NOT NULL
), placed AS (
    SELECT *,
        100 * count(*) OVER (PARTITION BY feed ORDER BY lag_s) >= 99 * count(*) OVER (PARTITION BY feed) AS covers
    FROM lags
)
SELECT feed, count(*) AS timed_rows, delay_s,
    count(*) FILTER (lag_s > 0) AS behind_rows,
    count(*) FILTER (lag_s > delay_s) AS beyond_delay_rows,
    min(lag_s) FILTER (covers) AS p99_lag_s,
    max(lag_s) AS max_lag_s
FROM placed
GROUP BY feed, delay_s
