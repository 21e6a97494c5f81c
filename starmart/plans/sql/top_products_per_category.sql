-- The three best-selling products by revenue within each category.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
), dp AS (
    SELECT p.product_id, p.product_name, c.category_name, c.description, p.supplier_id
    FROM src_products p LEFT JOIN src_categories c ON p.category_id = c.category_id
),
r AS (SELECT dp.category_name, f.product_id, COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue
      FROM fact f LEFT JOIN dp ON f.product_id = dp.product_id
      WHERE f.product_id IS NOT NULL GROUP BY dp.category_name, f.product_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM r)
SELECT category_name, rank, product_id, revenue FROM k WHERE rank <= 3
