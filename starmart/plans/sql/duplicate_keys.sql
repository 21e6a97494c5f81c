-- Order keys occurring in more than one staged order row.
SELECT order_id, COUNT(*) AS occurrences FROM src_orders GROUP BY order_id HAVING COUNT(*) > 1
