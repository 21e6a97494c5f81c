-- Nulls in every key and foreign-key column of the source tables.
SELECT 'src_orders' AS table_name, 'order_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(order_id) AS null_rows FROM src_orders
UNION ALL SELECT 'src_orders', 'customer_id', COUNT(*), COUNT(*) - COUNT(customer_id) FROM src_orders
UNION ALL SELECT 'src_orders', 'employee_id', COUNT(*), COUNT(*) - COUNT(employee_id) FROM src_orders
UNION ALL SELECT 'src_orders', 'ship_via', COUNT(*), COUNT(*) - COUNT(ship_via) FROM src_orders
UNION ALL SELECT 'src_order_details', 'order_id', COUNT(*), COUNT(*) - COUNT(order_id) FROM src_order_details
UNION ALL SELECT 'src_order_details', 'product_id', COUNT(*), COUNT(*) - COUNT(product_id) FROM src_order_details
UNION ALL SELECT 'src_customers', 'customer_id', COUNT(*), COUNT(*) - COUNT(customer_id) FROM src_customers
UNION ALL SELECT 'src_employees', 'employee_id', COUNT(*), COUNT(*) - COUNT(employee_id) FROM src_employees
UNION ALL SELECT 'src_employees', 'reports_to', COUNT(*), COUNT(*) - COUNT(reports_to) FROM src_employees
UNION ALL SELECT 'src_shippers', 'shipper_id', COUNT(*), COUNT(*) - COUNT(shipper_id) FROM src_shippers
UNION ALL SELECT 'src_suppliers', 'supplier_id', COUNT(*), COUNT(*) - COUNT(supplier_id) FROM src_suppliers
UNION ALL SELECT 'src_products', 'product_id', COUNT(*), COUNT(*) - COUNT(product_id) FROM src_products
UNION ALL SELECT 'src_products', 'supplier_id', COUNT(*), COUNT(*) - COUNT(supplier_id) FROM src_products
UNION ALL SELECT 'src_products', 'category_id', COUNT(*), COUNT(*) - COUNT(category_id) FROM src_products
UNION ALL SELECT 'src_categories', 'category_id', COUNT(*), COUNT(*) - COUNT(category_id) FROM src_categories
