SELECT user_id, behavior, channel, make_timestamp(epoch_ms * 1000) AS ts
FROM marketing_events
WHERE epoch_ms BETWEEN 0 AND 4102444799999
