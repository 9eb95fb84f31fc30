SELECT * REPLACE (ts::TIMESTAMP AS ts) FROM order_events WHERE tx_id <> '' AND ts IS NOT NULL
