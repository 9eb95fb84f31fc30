SELECT ts::DATE AS event_date, ad_id,
    count(*) FILTER (status = 'accepted') AS billable_clicks,
    count(*) FILTER (status <> 'accepted') AS rejected_clicks,
    count(DISTINCT user_id) FILTER (status = 'accepted') AS billed_users,
    count(DISTINCT user_id) FILTER (status <> 'accepted') AS blocked_users
FROM ${ad_click_cap_rolling}
GROUP BY ALL
