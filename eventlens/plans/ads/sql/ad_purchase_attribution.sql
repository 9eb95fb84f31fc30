WITH clicks AS ${stored_clicks}, credited AS (
    SELECT ad_id, user_id
    FROM behavior_events AS buys JOIN clicks USING (user_id)
    WHERE behavior = 'buy' AND buys.ts::TIMESTAMP BETWEEN clicks.ts AND clicks.ts + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY buys.seq ORDER BY clicks.ts DESC, clicks.seq DESC) = 1
)
SELECT ad_id, click_count, count(user_id) AS purchases, count(DISTINCT user_id) AS buyers
FROM (SELECT ad_id, count(*) AS click_count FROM clicks GROUP BY ad_id)
LEFT JOIN credited USING (ad_id)
GROUP BY ALL
