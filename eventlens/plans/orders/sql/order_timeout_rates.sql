SELECT window_start, order_count, timeouts, timeouts / order_count AS timeout_rate,
    waits[(50 * len(waits) + 99) // 100] AS p50_wait_s,
    waits[(95 * len(waits) + 99) // 100] AS p95_wait_s
FROM (
    SELECT date_trunc('hour', create_ts) AS window_start, count(*) AS order_count,
        count(*) - count(pay_ts) AS timeouts,
        list_sort(list((epoch_us(pay_ts) - epoch_us(create_ts)) // 1000000) FILTER (pay_ts IS NOT NULL)) AS waits
    FROM ${first_creates}
    GROUP BY window_start
)
