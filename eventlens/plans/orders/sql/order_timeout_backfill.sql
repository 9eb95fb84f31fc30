WITH order_log AS ${stored_orders}
SELECT * FROM ${payment_status}
