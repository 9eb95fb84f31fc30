WITH logins AS ${stored_logins}, alerts AS ${failure_pairs}, capped AS ${days_over_click_limit},
shopping AS (FROM behavior_events WHERE ts IS NOT NULL)
SELECT user_id,
    (SELECT count(*) FROM alerts WHERE user_id = flagged.user_id) AS failure_pairs,
    (SELECT count(*) FROM capped WHERE user_id = flagged.user_id) AS capped_ad_days,
    (SELECT coalesce(sum(rejected), 0)::BIGINT FROM capped WHERE user_id = flagged.user_id) AS rejected_clicks,
    (SELECT count(*) FROM shopping WHERE user_id = flagged.user_id AND behavior = 'pv') AS page_views,
    (SELECT count(*) FROM shopping WHERE user_id = flagged.user_id AND behavior = 'buy') AS purchases
FROM (SELECT user_id FROM alerts UNION SELECT user_id FROM capped) AS flagged
