-- Product dimension with category name and description flattened in.
WITH dp AS (
    SELECT p.product_id, p.product_name, c.category_name, c.description, p.supplier_id
    FROM src_products p LEFT JOIN src_categories c ON p.category_id = c.category_id
)
SELECT * FROM dp
