-- Staged orders with no order line.
SELECT DISTINCT o.order_id, o.customer_id, o.order_date FROM src_orders o
WHERE NOT EXISTS (SELECT 1 FROM src_order_details d WHERE d.order_id = o.order_id)
