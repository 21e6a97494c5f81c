-- For each product, the five products found in most of its orders.
WITH held AS (
    SELECT DISTINCT order_id, product_id FROM src_order_details
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM src_orders)
), pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS rank FROM pairs
)
SELECT r.product_id, r.rank, r.companion_id, r.orders_together, r.orders_together / t.orders AS share
FROM ranked r JOIN (SELECT product_id, COUNT(*) AS orders FROM held GROUP BY 1) t ON r.product_id = t.product_id WHERE r.rank <= 5
