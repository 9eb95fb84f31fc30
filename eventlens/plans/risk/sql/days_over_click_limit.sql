SELECT user_id, count(*) - 100 AS rejected FROM ${stored_clicks} GROUP BY user_id, ad_id, ts::DATE HAVING rejected > 0
