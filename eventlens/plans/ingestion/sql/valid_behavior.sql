SELECT seq, numbers[1] AS user_id, numbers[2] AS item_id, TRY_CAST(numbers[3] AS INTEGER) AS category_id,
    texts[4] AS behavior, ts
FROM ${checked_comma_lines}
WHERE feed = 'behavior_lines' AND reason IS NULL
