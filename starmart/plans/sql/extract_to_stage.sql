-- Manifest of the landed stage: data records written per table.
SELECT 'orders' AS table_name, COUNT(*) AS rows FROM src_orders
UNION ALL SELECT 'order_details', COUNT(*) FROM src_order_details
UNION ALL SELECT 'customers', COUNT(*) FROM src_customers
UNION ALL SELECT 'employees', COUNT(*) FROM src_employees
UNION ALL SELECT 'shippers', COUNT(*) FROM src_shippers
UNION ALL SELECT 'suppliers', COUNT(*) FROM src_suppliers
UNION ALL SELECT 'products', COUNT(*) FROM src_products
UNION ALL SELECT 'categories', COUNT(*) FROM src_categories
