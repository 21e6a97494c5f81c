-- Orphan rows and distinct orphan keys per foreign key of the star schema.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
), dp AS (
    SELECT p.product_id, p.product_name, c.category_name, c.description, p.supplier_id
    FROM src_products p LEFT JOIN src_categories c ON p.category_id = c.category_id
),
cal AS (SELECT CAST(DATE '1996-01-01' + INTERVAL (i) DAY AS DATE) AS full_date FROM range(1096) t(i)),
edges AS (
  SELECT 'fact_sales' AS child_table, 'customer_id' AS child_column, 'dim_customers' AS parent_table,
         CAST(f.customer_id AS VARCHAR) AS k,
         f.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.customer_id = f.customer_id) AS orphan
  FROM fact f
  UNION ALL
  SELECT 'fact_sales', 'employee_id', 'dim_employees', CAST(f.employee_id AS VARCHAR),
         f.employee_id IS NULL OR NOT EXISTS (SELECT 1 FROM src_employees e WHERE e.employee_id = f.employee_id)
  FROM fact f
  UNION ALL
  SELECT 'fact_sales', 'shipper_id', 'dim_shippers', CAST(f.shipper_id AS VARCHAR),
         f.shipper_id IS NULL OR NOT EXISTS (SELECT 1 FROM src_shippers s WHERE s.shipper_id = f.shipper_id)
  FROM fact f
  UNION ALL
  SELECT 'fact_sales', 'product_id', 'dim_products', CAST(f.product_id AS VARCHAR),
         f.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM dp WHERE dp.product_id = f.product_id)
  FROM fact f
  UNION ALL
  SELECT 'fact_sales', 'order_date', 'dim_date', CAST(f.order_date AS VARCHAR),
         f.order_date IS NULL OR NOT EXISTS (SELECT 1 FROM cal WHERE cal.full_date = f.order_date)
  FROM fact f
  UNION ALL
  SELECT 'dim_products', 'supplier_id', 'dim_suppliers', CAST(dp.supplier_id AS VARCHAR),
         dp.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM src_suppliers s WHERE s.supplier_id = dp.supplier_id)
  FROM dp
)
SELECT child_table, child_column, any_value(parent_table) AS parent_table,
       CAST(COUNT(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT k) FILTER (WHERE orphan) + MAX(CASE WHEN orphan AND k IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orphan_keys
FROM edges GROUP BY child_table, child_column
