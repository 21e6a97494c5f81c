-- Revenue and lines per weekday of the order date.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT strftime(f.order_date, '%a') AS day_name, dayofweek(f.order_date) IN (0, 6) AS is_weekend,
       COALESCE(SUM(f.unit_price * f.quantity * (1 - f.discount)), 0) AS revenue, COUNT(*) AS lines
FROM fact f GROUP BY 1, 2
