WITH clicks AS (SELECT *, 0 AS era FROM ${stored_clicks} UNION ALL SELECT *, 1 FROM ${valid_ad_clicks})
SELECT seq, user_id, ad_id, ts, period_start, status FROM ${rolling_cap} WHERE era = 1
