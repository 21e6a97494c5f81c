-- One row per order of the fact with lines, quantity and revenue.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT order_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity, COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue
FROM fact f GROUP BY order_id
