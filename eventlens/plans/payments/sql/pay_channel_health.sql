SELECT date_trunc('hour', received.ts) AS window_start,
    coalesce(nullif(received.pay_channel, ''), '(unknown)') AS pay_channel,
    count(DISTINCT received.seq) AS receipt_count,
    count(DISTINCT received.seq) FILTER (pays.seq IS NOT NULL) AS matched_receipts,
    matched_receipts / receipt_count AS match_rate,
    count(pays.seq) AS pairs,
    avg(epoch_us(received.ts) - epoch_us(pays.ts)) / 1000000 AS mean_lag_s
FROM ${stored_receipts} AS received
LEFT JOIN ${stored_payments} AS pays
    ON pays.tx_id = received.tx_id
    AND pays.ts BETWEEN received.ts - INTERVAL 30 SECOND AND received.ts + INTERVAL 30 SECOND
GROUP BY 1, 2
