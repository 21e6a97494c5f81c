-- Revenue, lines and orders per employee with display name.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT f.employee_id, any_value(e.first_name || ' ' || e.last_name) AS employee_name, COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue,
       COUNT(*) AS lines, COUNT(DISTINCT f.order_id) AS orders
FROM fact f LEFT JOIN src_employees e ON f.employee_id = e.employee_id GROUP BY f.employee_id
