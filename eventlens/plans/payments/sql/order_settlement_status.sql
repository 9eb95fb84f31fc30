WITH order_log AS ${stored_orders}, paid AS (
    SELECT started.order_id, create_ts, pays.ts AS pay_ts, tx_id
    FROM (SELECT order_id, min(ts) AS create_ts FROM order_log WHERE event_type = 'create' GROUP BY ALL) AS started
    LEFT JOIN (FROM order_log WHERE event_type = 'pay') AS pays
        ON pays.order_id = started.order_id AND pays.ts >= create_ts
    QUALIFY row_number() OVER (PARTITION BY started.order_id ORDER BY pays.ts, pays.seq) = 1
)
SELECT paid.*, received.ts AS receipt_ts, pay_channel,
    CASE
        WHEN pay_ts IS NULL THEN 'unpaid'
        WHEN received.ts IS NULL THEN 'no_receipt'
        WHEN pay_ts >= create_ts + INTERVAL 15 MINUTE THEN 'settled_late'
        ELSE 'settled'
    END AS status
FROM paid
LEFT JOIN ${stored_receipts} AS received
    ON received.tx_id = nullif(paid.tx_id, '')
    AND received.ts BETWEEN pay_ts - INTERVAL 30 SECOND AND pay_ts + INTERVAL 30 SECOND
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received.ts, received.seq) = 1
