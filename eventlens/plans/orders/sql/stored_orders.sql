SELECT * REPLACE (ts::TIMESTAMP AS ts) FROM order_events WHERE order_id IS NOT NULL AND ts IS NOT NULL
