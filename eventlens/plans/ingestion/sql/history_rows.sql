-- The rows of all history tables, with their columns other than seq and ts as a list of text.
SELECT 'behavior_events' AS feed, seq, ts::TIMESTAMP AS ts,
    [user_id::TEXT, item_id::TEXT, category_id::TEXT, behavior] AS required, NULL::TEXT AS optional
FROM behavior_events
UNION ALL
SELECT 'ad_clicks', seq, ts::TIMESTAMP, [user_id::TEXT, ad_id::TEXT, province, city], NULL FROM ad_clicks
UNION ALL
SELECT 'login_events', seq, ts::TIMESTAMP, [user_id::TEXT, ip, event_type], NULL FROM login_events
UNION ALL
SELECT 'order_events', seq, ts::TIMESTAMP, [order_id::TEXT, event_type], tx_id FROM order_events
UNION ALL
SELECT 'receipts', seq, ts::TIMESTAMP, [tx_id, pay_channel], NULL FROM receipts
