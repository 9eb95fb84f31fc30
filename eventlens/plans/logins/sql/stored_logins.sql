SELECT * REPLACE (ts::TIMESTAMP AS ts) FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
