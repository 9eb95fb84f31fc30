WITH started AS ${first_creates}, changes AS (
    SELECT create_ts AS ts, 'opened' AS change FROM started
    UNION ALL
    SELECT coalesce(pay_ts, create_ts + INTERVAL 15 MINUTE), status FROM started
)
SELECT *, sum(opened - paid - expired) OVER (ORDER BY minute_start)::BIGINT AS still_open
FROM (
    SELECT date_trunc('minute', ts) AS minute_start,
        count(*) FILTER (change = 'opened') AS opened,
        count(*) FILTER (change = 'success') AS paid,
        count(*) FILTER (change = 'timeout') AS expired
    FROM changes
    GROUP BY minute_start
)
