WITH promotions AS (SELECT * FROM ${timed_promotions} WHERE user_id <> ''), installs AS (
    SELECT user_id, min(ts) AS install_ts FROM promotions WHERE behavior = 'install' GROUP BY user_id
)
SELECT installs.user_id, install_ts, channel, ts AS click_ts,
    EXISTS (
        FROM promotions AS later
        WHERE later.user_id = installs.user_id AND later.behavior = 'uninstall' AND later.ts >= install_ts
    ) AS uninstalled
FROM installs
LEFT JOIN (FROM promotions WHERE behavior = 'click' AND channel <> '') AS clicks
    ON clicks.user_id = installs.user_id AND ts BETWEEN install_ts - INTERVAL 1 HOUR AND install_ts
QUALIFY row_number() OVER (PARTITION BY installs.user_id ORDER BY ts DESC, channel) = 1
