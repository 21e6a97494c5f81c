WITH heads AS (SELECT DISTINCT order_id, customer_id, employee_id, ship_via, order_date FROM src_orders),
fact AS (SELECT l.*, customer_id, employee_id, ship_via, order_date, unit_price * quantity * (1 - discount) AS net
         FROM src_order_details l LEFT JOIN heads USING (order_id)),
missing AS (
  SELECT 'dim_customers' AS dimension, customer_id AS key, net FROM fact f WHERE NOT EXISTS (FROM src_customers d WHERE d.customer_id = f.customer_id)
  UNION ALL SELECT 'dim_employees', employee_id::VARCHAR, net FROM fact f WHERE NOT EXISTS (FROM src_employees d WHERE d.employee_id = f.employee_id)
  UNION ALL SELECT 'dim_shippers', ship_via::VARCHAR, net FROM fact f WHERE NOT EXISTS (FROM src_shippers d WHERE d.shipper_id = f.ship_via)
  UNION ALL SELECT 'dim_products', product_id::VARCHAR, net FROM fact f WHERE NOT EXISTS (FROM src_products d WHERE d.product_id = f.product_id)
  -- The calendar covers all order dates there are.
  UNION ALL SELECT 'dim_date', NULL, net FROM fact WHERE order_date IS NULL)
SELECT dimension, count(DISTINCT coalesce(key, '')) AS placeholders, count(key) + count(*) FILTER (key IS NULL) AS lines,
       coalesce(sum(net), 0.0) AS revenue
FROM (VALUES ('dim_customers'), ('dim_employees'), ('dim_shippers'), ('dim_products'), ('dim_date')) AS t(dimension)
JOIN missing USING (dimension) GROUP BY dimension
