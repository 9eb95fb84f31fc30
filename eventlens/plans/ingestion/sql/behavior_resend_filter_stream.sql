SELECT DISTINCT user_id, item_id, category_id, behavior, ts::TIMESTAMP AS ts
FROM behavior_events
WHERE ts IS NOT NULL
