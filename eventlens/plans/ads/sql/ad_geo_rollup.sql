SELECT ts::DATE AS event_date, grain,
    CASE WHEN grain = 'total' THEN '(all)' ELSE coalesce(nullif(ad_clicks.province, ''), '(unknown)') END AS province,
    CASE WHEN grain <> 'city' THEN '(all)' ELSE coalesce(nullif(ad_clicks.city, ''), '(unknown)') END AS city,
    count(*) AS click_count,
    count(DISTINCT user_id) AS reach
FROM ad_clicks, unnest(['city', 'province', 'total']) AS grains (grain)
WHERE ts IS NOT NULL
GROUP BY ALL
