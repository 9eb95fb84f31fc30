WITH order_log AS ${valid_orders}
SELECT * FROM ${payment_status}
