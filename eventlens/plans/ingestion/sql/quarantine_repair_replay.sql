WITH original AS MATERIALIZED (
    FROM ${checked_comma_lines}
), unquoted AS (
    SELECT feed, width, ids, seq, string_split(replace(replace(line, '"', ''), ';', ','), ',') AS parts
    FROM original
    WHERE reason IS NOT NULL
), retried AS (
    WITH lines AS (
        SELECT feed, width, ids, seq, array_to_string([
            CASE WHEN place = width AND regexp_full_match(part, '[\x00-\x20]*[0-9]{13}[\x00-\x20]*')
                THEN regexp_extract(part, '[0-9]{10}') ELSE part END
            FOR part, place IN parts], ',') AS line
        FROM unquoted
    )
    FROM ${comma_line_checks}
)
SELECT feed, seq, 'loaded' AS status, ts, NULL::VARCHAR AS repaired_line FROM original WHERE reason IS NULL
UNION ALL SELECT feed, seq, 'repaired', ts, line FROM retried WHERE reason IS NULL
UNION ALL SELECT feed, seq, 'quarantined', NULL, NULL FROM retried WHERE reason IS NOT NULL
