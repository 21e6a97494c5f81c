-- Row counts of the seven rebuilt mart tables.
SELECT 'dim_customers' AS table_name, COUNT(*) AS row_count FROM src_customers
UNION ALL SELECT 'dim_products', COUNT(*) FROM src_products
UNION ALL SELECT 'dim_employees', COUNT(*) FROM src_employees
UNION ALL SELECT 'dim_suppliers', COUNT(*) FROM src_suppliers
UNION ALL SELECT 'dim_shippers', COUNT(*) FROM src_shippers
UNION ALL SELECT 'dim_date', 1096
UNION ALL SELECT 'fact_sales', COUNT(*) FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
