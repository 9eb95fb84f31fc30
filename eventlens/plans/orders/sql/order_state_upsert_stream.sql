SELECT order_id,
    min(ts) FILTER (event_type = 'create') AS create_ts,
    min(ts) FILTER (event_type = 'pay') AS pay_ts,
    last(event_type ORDER BY ts, seq) AS last_event_type,
    max(ts) AS last_ts,
    last(tx_id ORDER BY ts, seq) FILTER (tx_id <> '') AS tx_id,
    count(*) AS event_count
FROM ${stored_orders}
GROUP BY order_id
