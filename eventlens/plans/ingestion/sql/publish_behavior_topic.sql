SELECT concat(user_id, ',', item_id, ',', category_id, ',', behavior, ',', floor(epoch(ts))::BIGINT) AS value
FROM behavior_events
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
    AND NOT regexp_matches(coalesce(behavior, ''), '[,\r\n]')
