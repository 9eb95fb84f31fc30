SELECT * REPLACE (ts::TIMESTAMP AS ts)
FROM ad_clicks
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
