WITH pays AS ${stored_payments}, received AS ${stored_receipts}, waits AS (SELECT 5 AS wait_s)
SELECT * EXCLUDE (wait_s) FROM ${reconciliation}
