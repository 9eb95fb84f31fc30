SELECT tx_id, pays.seq AS pay_seq, order_id, pays.ts AS pay_ts,
    received.seq AS receipt_seq, pay_channel, received.ts AS receipt_ts
FROM ${valid_orders} AS pays JOIN ${valid_receipts} AS received USING (tx_id)
WHERE abs(epoch(received.ts) - epoch(pays.ts)) <= 30
