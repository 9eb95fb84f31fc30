WITH pays AS ${stored_payments}, received AS ${stored_receipts},
waits AS (SELECT unnest([1, 5, 30, 300, 3600])::BIGINT AS wait_s)
SELECT wait_s,
    count(*) FILTER (status = 'matched') AS matches,
    count(*) FILTER (status = 'unmatched_pay') AS unmatched_pays,
    count(*) FILTER (status = 'unmatched_receipt') AS unmatched_receipts
FROM waits LEFT JOIN ${reconciliation} USING (wait_s)
GROUP BY wait_s
