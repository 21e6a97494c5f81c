-- Rows, nulls and distinct non-null values of every source column.
SELECT 'src_orders' AS table_name, 'order_id' AS column_name, 1 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(order_id) AS nulls, COUNT(DISTINCT order_id) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'customer_id' AS column_name, 2 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(customer_id) AS nulls, COUNT(DISTINCT customer_id) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'employee_id' AS column_name, 3 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(employee_id) AS nulls, COUNT(DISTINCT employee_id) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'order_date' AS column_name, 4 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(order_date) AS nulls, COUNT(DISTINCT order_date) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'required_date' AS column_name, 5 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(required_date) AS nulls, COUNT(DISTINCT required_date) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'shipped_date' AS column_name, 6 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(shipped_date) AS nulls, COUNT(DISTINCT shipped_date) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'ship_via' AS column_name, 7 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(ship_via) AS nulls, COUNT(DISTINCT ship_via) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'freight' AS column_name, 8 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(freight) AS nulls, COUNT(DISTINCT freight) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'ship_name' AS column_name, 9 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(ship_name) AS nulls, COUNT(DISTINCT ship_name) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'ship_address' AS column_name, 10 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(ship_address) AS nulls, COUNT(DISTINCT ship_address) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'ship_city' AS column_name, 11 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(ship_city) AS nulls, COUNT(DISTINCT ship_city) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'ship_region' AS column_name, 12 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(ship_region) AS nulls, COUNT(DISTINCT ship_region) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'ship_postal_code' AS column_name, 13 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(ship_postal_code) AS nulls, COUNT(DISTINCT ship_postal_code) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_orders' AS table_name, 'ship_country' AS column_name, 14 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(ship_country) AS nulls, COUNT(DISTINCT ship_country) AS distinct_values FROM src_orders
UNION ALL SELECT 'src_order_details' AS table_name, 'order_id' AS column_name, 1 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(order_id) AS nulls, COUNT(DISTINCT order_id) AS distinct_values FROM src_order_details
UNION ALL SELECT 'src_order_details' AS table_name, 'product_id' AS column_name, 2 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(product_id) AS nulls, COUNT(DISTINCT product_id) AS distinct_values FROM src_order_details
UNION ALL SELECT 'src_order_details' AS table_name, 'unit_price' AS column_name, 3 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(unit_price) AS nulls, COUNT(DISTINCT unit_price) AS distinct_values FROM src_order_details
UNION ALL SELECT 'src_order_details' AS table_name, 'quantity' AS column_name, 4 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(quantity) AS nulls, COUNT(DISTINCT quantity) AS distinct_values FROM src_order_details
UNION ALL SELECT 'src_order_details' AS table_name, 'discount' AS column_name, 5 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(discount) AS nulls, COUNT(DISTINCT discount) AS distinct_values FROM src_order_details
UNION ALL SELECT 'src_customers' AS table_name, 'customer_id' AS column_name, 1 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(customer_id) AS nulls, COUNT(DISTINCT customer_id) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'company_name' AS column_name, 2 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(company_name) AS nulls, COUNT(DISTINCT company_name) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'contact_name' AS column_name, 3 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(contact_name) AS nulls, COUNT(DISTINCT contact_name) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'contact_title' AS column_name, 4 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(contact_title) AS nulls, COUNT(DISTINCT contact_title) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'address' AS column_name, 5 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(address) AS nulls, COUNT(DISTINCT address) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'city' AS column_name, 6 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(city) AS nulls, COUNT(DISTINCT city) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'region' AS column_name, 7 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(region) AS nulls, COUNT(DISTINCT region) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'postal_code' AS column_name, 8 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(postal_code) AS nulls, COUNT(DISTINCT postal_code) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'country' AS column_name, 9 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(country) AS nulls, COUNT(DISTINCT country) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'phone' AS column_name, 10 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(phone) AS nulls, COUNT(DISTINCT phone) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_customers' AS table_name, 'fax' AS column_name, 11 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(fax) AS nulls, COUNT(DISTINCT fax) AS distinct_values FROM src_customers
UNION ALL SELECT 'src_employees' AS table_name, 'employee_id' AS column_name, 1 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(employee_id) AS nulls, COUNT(DISTINCT employee_id) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'last_name' AS column_name, 2 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(last_name) AS nulls, COUNT(DISTINCT last_name) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'first_name' AS column_name, 3 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(first_name) AS nulls, COUNT(DISTINCT first_name) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'title' AS column_name, 4 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(title) AS nulls, COUNT(DISTINCT title) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'title_of_courtesy' AS column_name, 5 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(title_of_courtesy) AS nulls, COUNT(DISTINCT title_of_courtesy) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'birth_date' AS column_name, 6 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(birth_date) AS nulls, COUNT(DISTINCT birth_date) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'hire_date' AS column_name, 7 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(hire_date) AS nulls, COUNT(DISTINCT hire_date) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'address' AS column_name, 8 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(address) AS nulls, COUNT(DISTINCT address) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'city' AS column_name, 9 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(city) AS nulls, COUNT(DISTINCT city) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'region' AS column_name, 10 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(region) AS nulls, COUNT(DISTINCT region) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'postal_code' AS column_name, 11 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(postal_code) AS nulls, COUNT(DISTINCT postal_code) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'country' AS column_name, 12 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(country) AS nulls, COUNT(DISTINCT country) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'home_phone' AS column_name, 13 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(home_phone) AS nulls, COUNT(DISTINCT home_phone) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'extension' AS column_name, 14 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(extension) AS nulls, COUNT(DISTINCT extension) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'photo' AS column_name, 15 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(photo) AS nulls, COUNT(DISTINCT photo) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'notes' AS column_name, 16 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(notes) AS nulls, COUNT(DISTINCT notes) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'reports_to' AS column_name, 17 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(reports_to) AS nulls, COUNT(DISTINCT reports_to) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_employees' AS table_name, 'photo_path' AS column_name, 18 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(photo_path) AS nulls, COUNT(DISTINCT photo_path) AS distinct_values FROM src_employees
UNION ALL SELECT 'src_shippers' AS table_name, 'shipper_id' AS column_name, 1 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(shipper_id) AS nulls, COUNT(DISTINCT shipper_id) AS distinct_values FROM src_shippers
UNION ALL SELECT 'src_shippers' AS table_name, 'company_name' AS column_name, 2 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(company_name) AS nulls, COUNT(DISTINCT company_name) AS distinct_values FROM src_shippers
UNION ALL SELECT 'src_shippers' AS table_name, 'phone' AS column_name, 3 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(phone) AS nulls, COUNT(DISTINCT phone) AS distinct_values FROM src_shippers
UNION ALL SELECT 'src_suppliers' AS table_name, 'supplier_id' AS column_name, 1 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(supplier_id) AS nulls, COUNT(DISTINCT supplier_id) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'company_name' AS column_name, 2 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(company_name) AS nulls, COUNT(DISTINCT company_name) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'contact_name' AS column_name, 3 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(contact_name) AS nulls, COUNT(DISTINCT contact_name) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'contact_title' AS column_name, 4 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(contact_title) AS nulls, COUNT(DISTINCT contact_title) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'address' AS column_name, 5 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(address) AS nulls, COUNT(DISTINCT address) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'city' AS column_name, 6 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(city) AS nulls, COUNT(DISTINCT city) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'region' AS column_name, 7 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(region) AS nulls, COUNT(DISTINCT region) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'postal_code' AS column_name, 8 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(postal_code) AS nulls, COUNT(DISTINCT postal_code) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'country' AS column_name, 9 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(country) AS nulls, COUNT(DISTINCT country) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'phone' AS column_name, 10 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(phone) AS nulls, COUNT(DISTINCT phone) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'fax' AS column_name, 11 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(fax) AS nulls, COUNT(DISTINCT fax) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_suppliers' AS table_name, 'homepage' AS column_name, 12 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(homepage) AS nulls, COUNT(DISTINCT homepage) AS distinct_values FROM src_suppliers
UNION ALL SELECT 'src_products' AS table_name, 'product_id' AS column_name, 1 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(product_id) AS nulls, COUNT(DISTINCT product_id) AS distinct_values FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'product_name' AS column_name, 2 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(product_name) AS nulls, COUNT(DISTINCT product_name) AS distinct_values FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'supplier_id' AS column_name, 3 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(supplier_id) AS nulls, COUNT(DISTINCT supplier_id) AS distinct_values FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'category_id' AS column_name, 4 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(category_id) AS nulls, COUNT(DISTINCT category_id) AS distinct_values FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'quantity_per_unit' AS column_name, 5 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(quantity_per_unit) AS nulls, COUNT(DISTINCT quantity_per_unit) AS distinct_values FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'unit_price' AS column_name, 6 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(unit_price) AS nulls, COUNT(DISTINCT unit_price) AS distinct_values FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'units_in_stock' AS column_name, 7 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(units_in_stock) AS nulls, COUNT(DISTINCT units_in_stock) AS distinct_values FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'units_on_order' AS column_name, 8 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(units_on_order) AS nulls, COUNT(DISTINCT units_on_order) AS distinct_values FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'reorder_level' AS column_name, 9 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(reorder_level) AS nulls, COUNT(DISTINCT reorder_level) AS distinct_values FROM src_products
UNION ALL SELECT 'src_products' AS table_name, 'discontinued' AS column_name, 10 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(discontinued) AS nulls, COUNT(DISTINCT discontinued) AS distinct_values FROM src_products
UNION ALL SELECT 'src_categories' AS table_name, 'category_id' AS column_name, 1 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(category_id) AS nulls, COUNT(DISTINCT category_id) AS distinct_values FROM src_categories
UNION ALL SELECT 'src_categories' AS table_name, 'category_name' AS column_name, 2 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(category_name) AS nulls, COUNT(DISTINCT category_name) AS distinct_values FROM src_categories
UNION ALL SELECT 'src_categories' AS table_name, 'description' AS column_name, 3 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(description) AS nulls, COUNT(DISTINCT description) AS distinct_values FROM src_categories
UNION ALL SELECT 'src_categories' AS table_name, 'picture' AS column_name, 4 AS position, COUNT(*) AS rows, COUNT(*) - COUNT(picture) AS nulls, COUNT(DISTINCT picture) AS distinct_values FROM src_categories
