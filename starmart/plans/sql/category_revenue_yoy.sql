-- Year-over-year revenue growth per category.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
), dp AS (
    SELECT p.product_id, p.product_name, c.category_name, c.description, p.supplier_id
    FROM src_products p LEFT JOIN src_categories c ON p.category_id = c.category_id
),
y AS (SELECT dp.category_name, CAST(year(f.order_date) AS INTEGER) AS year, COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue
      FROM fact f LEFT JOIN dp ON f.product_id = dp.product_id
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category_name, a.year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE a.revenue / b.revenue - 1 END AS growth
FROM y a LEFT JOIN y b ON a.category_name IS NOT DISTINCT FROM b.category_name AND b.year = a.year - 1
