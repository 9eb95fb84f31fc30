-- Reconciles the tables `pays` and `received` for each `wait_s` in a table `waits`, by stepping from one
-- waiting record to the next.
WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY coalesce(nullif(tx_id, ''), '') ORDER BY ts, side, seq) AS n
    FROM (
        SELECT 'pay' AS side, seq, tx_id, ts, order_id FROM pays
        UNION ALL BY NAME
        SELECT 'receipt' AS side, seq, tx_id, ts, pay_channel FROM received
    )
), offers AS MATERIALIZED (
    SELECT wait_s, this.tx_id, this.n, this,
        CASE WHEN later.ts <= this.ts + to_seconds(wait_s) THEN later END AS partner
    FROM records AS this
    LEFT JOIN records AS later
        ON later.tx_id = nullif(this.tx_id, '') AND later.n = this.n + 1 AND later.side <> this.side,
    waits
), waiting AS (
    SELECT * FROM offers WHERE n = 1 OR coalesce(tx_id, '') = ''
    UNION ALL
    SELECT offers.*
    FROM waiting JOIN offers USING (wait_s, tx_id)
    WHERE tx_id <> '' AND offers.n = waiting.n + CASE WHEN waiting.partner IS NULL THEN 1 ELSE 2 END
)
SELECT wait_s, tx_id, pay.seq AS pay_seq, pay.order_id AS order_id, pay.ts AS pay_ts,
    receipt.seq AS receipt_seq, receipt.pay_channel AS pay_channel, receipt.ts AS receipt_ts, status
FROM (
    SELECT wait_s, tx_id,
        CASE this.side WHEN 'pay' THEN this ELSE partner END AS pay,
        CASE this.side WHEN 'pay' THEN partner ELSE this END AS receipt,
        CASE WHEN partner IS NULL THEN 'unmatched_' || this.side ELSE 'matched' END AS status
    FROM waiting
)
