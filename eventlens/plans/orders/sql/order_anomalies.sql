WITH order_log AS ${stored_orders},
creates AS (FROM order_log WHERE event_type = 'create'),
pays AS (FROM order_log WHERE event_type = 'pay')
SELECT order_id, 'pay_without_create' AS anomaly FROM pays ANTI JOIN creates USING (order_id)
UNION
SELECT order_id, 'pay_before_create' FROM pays WHERE ts < (SELECT min(ts) FROM creates WHERE order_id = pays.order_id)
UNION
SELECT order_id, 'repeated_create' FROM creates GROUP BY order_id HAVING count(DISTINCT ts) > 1
UNION
SELECT order_id, 'pay_without_tx' FROM pays WHERE coalesce(tx_id, '') = ''
UNION
SELECT order_id, 'double_charge' FROM pays WHERE tx_id <> '' GROUP BY order_id HAVING count(DISTINCT tx_id) > 1
UNION
SELECT order_id, 'shared_tx' FROM pays
WHERE tx_id <> '' AND tx_id IN (SELECT tx_id FROM pays GROUP BY tx_id HAVING count(DISTINCT order_id) > 1)
