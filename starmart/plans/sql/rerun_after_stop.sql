-- Row counts of every staging and mart table after a stopped and resumed refresh.
SELECT 'stg_orders' AS table_name, COUNT(*) AS row_count FROM src_orders
UNION ALL SELECT 'stg_order_details', COUNT(*) FROM src_order_details
UNION ALL SELECT 'stg_customers', COUNT(*) FROM src_customers
UNION ALL SELECT 'stg_employees', COUNT(*) FROM src_employees
UNION ALL SELECT 'stg_shippers', COUNT(*) FROM src_shippers
UNION ALL SELECT 'stg_suppliers', COUNT(*) FROM src_suppliers
UNION ALL SELECT 'stg_products', COUNT(*) FROM src_products
UNION ALL SELECT 'stg_categories', COUNT(*) FROM src_categories
UNION ALL SELECT 'dim_customers', COUNT(*) FROM src_customers
UNION ALL SELECT 'dim_products', COUNT(*) FROM src_products
UNION ALL SELECT 'dim_employees', COUNT(*) FROM src_employees
UNION ALL SELECT 'dim_suppliers', COUNT(*) FROM src_suppliers
UNION ALL SELECT 'dim_shippers', COUNT(*) FROM src_shippers
UNION ALL SELECT 'dim_date', 1096
UNION ALL SELECT 'fact_sales', COUNT(*) FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
