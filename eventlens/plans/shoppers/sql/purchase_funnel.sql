WITH viewed_events AS (
    SELECT *, min(ts) FILTER (behavior = 'pv') OVER (PARTITION BY user_id, item_id, category_id) AS first_view
    FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
), journeys AS (
    SELECT category_id,
        min(ts) FILTER (behavior IN ('cart', 'fav')) AS first_save,
        max(ts) FILTER (behavior = 'buy') AS last_buy
    FROM viewed_events
    WHERE ts >= first_view
    GROUP BY user_id, item_id, category_id
)
SELECT category_id, count(*) AS viewed, count(first_save) AS saved,
    count(*) FILTER (last_buy >= first_save) AS bought, bought / viewed AS conversion
FROM journeys
GROUP BY category_id
