-- Employees ranked by revenue within their title.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
),
r AS (SELECT e.employee_id, e.title,
             COALESCE((SELECT SUM(unit_price * quantity * (1 - discount)) FROM fact f WHERE f.employee_id = e.employee_id), 0) AS revenue
      FROM src_employees e)
SELECT employee_id, title, revenue, CAST(rank() OVER (PARTITION BY title ORDER BY revenue DESC) AS INTEGER) AS title_rank FROM r
