SELECT feed, seq, ts, user_id, ad_id, province, city, ip, event_type, order_id, tx_id, pay_channel
FROM (
    SELECT 'ad_click_lines' AS feed, * FROM ${valid_ad_clicks}
    UNION ALL BY NAME SELECT 'login_lines' AS feed, * FROM ${valid_logins}
    UNION ALL BY NAME SELECT 'order_lines' AS feed, * FROM ${valid_orders}
    UNION ALL BY NAME SELECT 'receipt_lines' AS feed, * FROM ${valid_receipts}
)
