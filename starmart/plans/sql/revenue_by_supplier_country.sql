-- Revenue, lines and suppliers by supplier country, via each sold product.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT s.country, COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue, COUNT(*) AS lines, COUNT(DISTINCT s.supplier_id) AS suppliers
FROM fact f LEFT JOIN src_products p ON f.product_id = p.product_id
LEFT JOIN src_suppliers s ON p.supplier_id = s.supplier_id GROUP BY s.country
