-- Each order's earliest create, with its pay if that came in time.
SELECT * FROM ${order_timeout_backfill} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY create_ts) = 1
