WITH pays AS (FROM ${valid_orders} WHERE tx_id <> ''), received AS ${valid_receipts}, waits AS (SELECT 5 AS wait_s)
SELECT * EXCLUDE (wait_s) FROM ${reconciliation}
