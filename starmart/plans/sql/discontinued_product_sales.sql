-- Revenue, lines and products still sold among discontinued products, per category and order year.
WITH fact AS (
    SELECT d.product_id, o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT c.category_name, CAST(year(f.order_date) AS INTEGER) AS year,
       COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue,
       COUNT(*) AS lines, COUNT(DISTINCT p.product_id) AS products
FROM fact f JOIN src_products p ON f.product_id = p.product_id AND p.discontinued
LEFT JOIN src_categories c ON p.category_id = c.category_id
GROUP BY 1, 2
