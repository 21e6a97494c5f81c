-- Staged line count against fact row count.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT a.n AS staging_lines, b.n AS fact_lines, a.n = b.n AS equal
FROM (SELECT COUNT(*) AS n FROM src_order_details) a, (SELECT COUNT(*) AS n FROM fact) b
