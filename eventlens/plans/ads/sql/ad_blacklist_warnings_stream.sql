WITH clicks AS (SELECT *, 0 AS era FROM ${valid_ad_clicks})
SELECT user_id, ad_id, period_start, seq, ts AS warned_ts,
    format('user {} clicked ad {} more than 100 times', user_id, ad_id) AS message
FROM ${rolling_cap}
WHERE status = 'warned'
