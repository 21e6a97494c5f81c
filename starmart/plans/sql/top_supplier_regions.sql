-- The ten suppliers with the most revenue.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
),
r AS (SELECT s.supplier_id, any_value(s.company_name) AS company_name, any_value(s.region) AS region,
             any_value(s.country) AS country, COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue
      FROM fact f JOIN src_products p ON f.product_id = p.product_id
      JOIN src_suppliers s ON p.supplier_id = s.supplier_id GROUP BY s.supplier_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, supplier_id) AS INTEGER) AS rank, supplier_id,
       company_name, region, country, revenue
FROM r ORDER BY rank LIMIT 10
