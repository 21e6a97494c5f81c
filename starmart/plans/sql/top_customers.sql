-- The ten customers with the highest revenue.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
),
r AS (SELECT f.customer_id, COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue, COUNT(DISTINCT f.order_id) AS orders
      FROM fact f WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id),
k AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, * FROM r)
SELECT k.rank, k.customer_id, c.company_name, k.revenue, k.orders
FROM k LEFT JOIN src_customers c ON k.customer_id = c.customer_id WHERE k.rank <= 10
