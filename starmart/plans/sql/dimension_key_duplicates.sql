-- Repeated natural keys per sourced dimension.
WITH dp AS (
    SELECT p.product_id, p.product_name, c.category_name, c.description, p.supplier_id
    FROM src_products p LEFT JOIN src_categories c ON p.category_id = c.category_id
),
k AS (SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS k FROM src_customers
      UNION ALL SELECT 'dim_products', CAST(product_id AS VARCHAR) FROM dp
      UNION ALL SELECT 'dim_employees', CAST(employee_id AS VARCHAR) FROM src_employees
      UNION ALL SELECT 'dim_suppliers', CAST(supplier_id AS VARCHAR) FROM src_suppliers
      UNION ALL SELECT 'dim_shippers', CAST(shipper_id AS VARCHAR) FROM src_shippers),
g AS (SELECT dimension, k, COUNT(*) AS n FROM k GROUP BY dimension, k)
SELECT dimension, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) FILTER (WHERE n > 1) AS duplicate_keys,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_rows
FROM g GROUP BY dimension
