SELECT seq, user_id, item_id, category_id, ts::TIMESTAMP AS ts
FROM behavior_events
WHERE behavior = 'pv' AND ts IS NOT NULL
