-- Orders whose line count differs between staging and the fact.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
),
s AS (SELECT order_id, COUNT(*) AS n, COALESCE(SUM(unit_price * quantity * (1 - discount)), 0) AS r
      FROM src_order_details GROUP BY order_id),
t AS (SELECT order_id, COUNT(*) AS n, COALESCE(SUM(unit_price * quantity * (1 - discount)), 0) AS r
      FROM fact GROUP BY order_id)
SELECT s.order_id, s.n AS staging_lines, COALESCE(t.n, 0) AS fact_lines, s.r AS staging_revenue,
       COALESCE(t.r, 0) AS fact_revenue
FROM s LEFT JOIN t ON s.order_id = t.order_id WHERE s.n <> COALESCE(t.n, 0)
