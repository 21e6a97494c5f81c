-- Fact rows whose multiplicity changes when order copies collapse.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
),
dedup AS (SELECT DISTINCT * FROM src_orders),
after AS (SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
                 o.order_date, d.unit_price, d.quantity, d.discount
          FROM src_order_details d JOIN dedup o ON d.order_id = o.order_id),
b AS (SELECT *, COUNT(*) AS n FROM fact GROUP BY ALL),
a AS (SELECT *, COUNT(*) AS n FROM after GROUP BY ALL)
SELECT COALESCE(b.order_id, a.order_id) AS order_id, COALESCE(b.customer_id, a.customer_id) AS customer_id,
       COALESCE(b.employee_id, a.employee_id) AS employee_id, COALESCE(b.shipper_id, a.shipper_id) AS shipper_id,
       COALESCE(b.product_id, a.product_id) AS product_id, COALESCE(b.order_date, a.order_date) AS order_date,
       COALESCE(b.unit_price, a.unit_price) AS unit_price, COALESCE(b.quantity, a.quantity) AS quantity,
       COALESCE(b.discount, a.discount) AS discount, COALESCE(b.n, 0) AS count_before, COALESCE(a.n, 0) AS count_after
FROM b FULL JOIN a ON b.order_id IS NOT DISTINCT FROM a.order_id AND b.customer_id IS NOT DISTINCT FROM a.customer_id
 AND b.employee_id IS NOT DISTINCT FROM a.employee_id AND b.shipper_id IS NOT DISTINCT FROM a.shipper_id
 AND b.product_id IS NOT DISTINCT FROM a.product_id AND b.order_date IS NOT DISTINCT FROM a.order_date
 AND b.unit_price IS NOT DISTINCT FROM a.unit_price AND b.quantity IS NOT DISTINCT FROM a.quantity
 AND b.discount IS NOT DISTINCT FROM a.discount
WHERE COALESCE(b.n, 0) <> COALESCE(a.n, 0)
