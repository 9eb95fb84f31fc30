WITH records AS (
    SELECT 'pay' AS side, seq, tx_id, ts FROM ${stored_payments}
    UNION ALL
    SELECT 'receipt', seq, tx_id, ts FROM ${stored_receipts}
), nearest AS (
    SELECT this.*, other.seq AS nearest_seq, other.ts AS nearest_ts,
        abs(epoch_us(other.ts) - epoch_us(this.ts)) AS distance
    FROM records AS this
    LEFT JOIN records AS other ON other.tx_id = nullif(this.tx_id, '') AND other.side <> this.side
    QUALIFY row_number() OVER (PARTITION BY this.side, this.seq ORDER BY distance, other.ts, other.seq) = 1
)
SELECT * EXCLUDE (distance),
    CASE WHEN nearest_ts < ts THEN 'partner_earlier' WHEN nearest_ts > ts THEN 'partner_later' ELSE 'no_partner'
    END AS reason
FROM nearest
WHERE distance IS NULL OR distance > 5000000
