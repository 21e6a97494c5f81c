-- Fact lines per order year and whether the fixed 1996-1998 calendar covers it.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT CAST(year(order_date) AS INTEGER) AS year, COUNT(*) AS lines,
       COALESCE(year(order_date) BETWEEN 1996 AND 1998, false) AS in_calendar
FROM fact GROUP BY 1, 3
