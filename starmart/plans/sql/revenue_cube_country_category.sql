-- Revenue for every combination of customer country and category, with subtotals.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
), dp AS (
    SELECT p.product_id, p.product_name, c.category_name, c.description, p.supplier_id
    FROM src_products p LEFT JOIN src_categories c ON p.category_id = c.category_id
),
x AS (SELECT c.country, dp.category_name, f.unit_price * f.quantity * (1 - f.discount) AS r
      FROM fact f LEFT JOIN src_customers c ON f.customer_id = c.customer_id
      LEFT JOIN dp ON f.product_id = dp.product_id)
SELECT GROUPING(country) = 1 AS all_countries, GROUPING(category_name) = 1 AS all_categories,
       country, category_name, COALESCE(SUM(r), 0) AS revenue, COUNT(*) AS lines
FROM x GROUP BY CUBE (country, category_name)
