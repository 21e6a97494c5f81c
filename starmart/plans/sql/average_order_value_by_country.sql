-- Orders, revenue and average order value by customer country.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT c.country, COUNT(DISTINCT f.order_id) AS orders, COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue,
       COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) / COUNT(DISTINCT f.order_id) AS avg_order_value
FROM fact f LEFT JOIN src_customers c ON f.customer_id = c.customer_id GROUP BY c.country
