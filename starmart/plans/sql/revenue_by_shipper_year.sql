-- Revenue and lines per shipper and order year.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT f.shipper_id, any_value(s.company_name) AS company_name, CAST(year(f.order_date) AS INTEGER) AS year,
       COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue, COUNT(*) AS lines
FROM fact f LEFT JOIN src_shippers s ON f.shipper_id = s.shipper_id GROUP BY f.shipper_id, 3
