-- Distinct rows of the staged orders.
SELECT DISTINCT * FROM src_orders
