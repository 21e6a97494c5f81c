-- Revenue, lines and orders per calendar month.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
       COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue, COUNT(*) AS lines, COUNT(DISTINCT f.order_id) AS orders
FROM fact f GROUP BY 1, 2
