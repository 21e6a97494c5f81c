-- Rows loaded into each typed staging table.
SELECT 'stg_orders' AS table_name, COUNT(*) AS rows_loaded FROM src_orders
UNION ALL SELECT 'stg_order_details', COUNT(*) FROM src_order_details
UNION ALL SELECT 'stg_customers', COUNT(*) FROM src_customers
UNION ALL SELECT 'stg_employees', COUNT(*) FROM src_employees
UNION ALL SELECT 'stg_shippers', COUNT(*) FROM src_shippers
UNION ALL SELECT 'stg_suppliers', COUNT(*) FROM src_suppliers
UNION ALL SELECT 'stg_products', COUNT(*) FROM src_products
UNION ALL SELECT 'stg_categories', COUNT(*) FROM src_categories
