WITH moves AS (
    SELECT user_id, item_id, ts, lead(item_id) OVER seen AS next_item_id, lead(ts) OVER seen AS next_ts
    FROM ${stored_views}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    WINDOW seen AS (PARTITION BY user_id ORDER BY ts, seq)
), counts AS (
    SELECT item_id, next_item_id, count(DISTINCT user_id) AS user_count
    FROM moves
    WHERE next_item_id <> item_id AND next_ts <= ts + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY user_count DESC, next_item_id) AS rank,
    next_item_id, user_count
FROM counts
QUALIFY rank <= 5
