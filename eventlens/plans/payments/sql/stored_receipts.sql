SELECT * REPLACE (ts::TIMESTAMP AS ts) FROM receipts WHERE ts IS NOT NULL
