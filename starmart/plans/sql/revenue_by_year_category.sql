-- Revenue and lines by order year and product category.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
), dp AS (
    SELECT p.product_id, p.product_name, c.category_name, c.description, p.supplier_id
    FROM src_products p LEFT JOIN src_categories c ON p.category_id = c.category_id
)
SELECT CAST(year(f.order_date) AS INTEGER) AS year, dp.category_name, COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue, COUNT(*) AS lines
FROM fact f LEFT JOIN dp ON f.product_id = dp.product_id GROUP BY 1, 2
