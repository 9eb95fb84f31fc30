WITH shopping AS (
    SELECT * REPLACE (ts::TIMESTAMP AS ts)
    FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT seq AS cart_seq, user_id, item_id, ts AS cart_ts, ts + INTERVAL 15 MINUTE AS deadline_ts
FROM shopping AS carts
WHERE behavior = 'cart' AND NOT EXISTS (
    FROM shopping AS buys
    WHERE buys.behavior = 'buy' AND buys.user_id = carts.user_id AND buys.item_id = carts.item_id
        AND buys.ts >= carts.ts AND buys.ts < carts.ts + INTERVAL 15 MINUTE
)
