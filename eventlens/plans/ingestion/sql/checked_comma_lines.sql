-- Every line of the five comma feeds, with its trimmed fields and the reason to reject it, if any.
WITH lines AS (
    SELECT 'behavior_lines' AS feed, 5 AS width, 3 AS ids, seq, line FROM behavior_lines
    UNION ALL SELECT 'ad_click_lines', 5, 2, seq, line FROM ad_click_lines
    UNION ALL SELECT 'login_lines', 4, 1, seq, line FROM login_lines
    UNION ALL SELECT 'order_lines', 4, 1, seq, line FROM order_lines
    UNION ALL SELECT 'receipt_lines', 3, 0, seq, line FROM receipt_lines
)
SELECT * FROM ${comma_line_checks}
