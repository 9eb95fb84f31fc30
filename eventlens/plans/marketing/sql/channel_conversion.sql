SELECT ts::DATE AS event_date, channel,
    count(DISTINCT user_id) FILTER (behavior = 'click') AS clickers,
    count(DISTINCT user_id) FILTER (behavior = 'download') AS downloaders,
    count(DISTINCT user_id) FILTER (behavior = 'install') AS installers,
    count(DISTINCT user_id) FILTER (behavior = 'uninstall') AS uninstallers,
    installers - uninstallers AS net_installers,
    installers / nullif(clickers, 0) AS install_rate
FROM ${timed_promotions}
WHERE user_id <> '' AND channel <> '' AND behavior IN ('click', 'download', 'install', 'uninstall')
GROUP BY event_date, channel
