-- Gross and net revenue per discount level.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT discount, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity,
       COALESCE(SUM(unit_price * quantity), 0) AS gross,
       COALESCE(SUM(unit_price * quantity * (1 - discount)), 0) AS revenue
FROM fact GROUP BY discount
