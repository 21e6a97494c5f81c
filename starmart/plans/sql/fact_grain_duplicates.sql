-- (order, product) pairs with more than one fact row.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
)
SELECT order_id, product_id, COUNT(*) AS lines FROM fact GROUP BY order_id, product_id HAVING COUNT(*) > 1
