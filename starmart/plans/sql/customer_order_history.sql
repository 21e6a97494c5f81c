-- Per customer: first and last order date, orders and lifetime revenue.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
),
o AS (SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
             COUNT(DISTINCT order_id) AS orders
      FROM src_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT customer_id, SUM(unit_price * quantity * (1 - discount)) AS revenue FROM fact GROUP BY customer_id)
SELECT o.customer_id, o.first_order_date, o.last_order_date, o.orders, COALESCE(r.revenue, 0) AS revenue
FROM o LEFT JOIN r ON o.customer_id = r.customer_id
