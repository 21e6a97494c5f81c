WITH heads AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id, employee_id, ship_via, order_date FROM src_orders
  ORDER BY order_id, order_date NULLS FIRST, customer_id NULLS FIRST, employee_id NULLS FIRST, ship_via NULLS FIRST
), judged AS (
  SELECT d.*, CASE
    WHEN h.order_id IS NULL THEN 'order_id'
    WHEN NOT EXISTS (FROM src_customers c WHERE c.customer_id = h.customer_id) THEN 'customer_id'
    WHEN NOT EXISTS (FROM src_employees e WHERE e.employee_id = h.employee_id) THEN 'employee_id'
    WHEN NOT EXISTS (FROM src_shippers s WHERE s.shipper_id = h.ship_via) THEN 'shipper_id'
    WHEN NOT EXISTS (FROM src_products p WHERE p.product_id = d.product_id) THEN 'product_id'
    WHEN h.order_date IS NULL THEN 'order_date'
    ELSE 'published' END AS outcome
  FROM src_order_details d LEFT JOIN heads h ON h.order_id = d.order_id
)
SELECT outcome, count(*) AS lines, coalesce(sum(unit_price * quantity * (1 - discount)), 0) AS revenue
FROM judged GROUP BY outcome
