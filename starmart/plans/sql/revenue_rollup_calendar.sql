-- Revenue subtotals at month, quarter, year and total level.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
),
x AS (SELECT CAST(year(order_date) AS INTEGER) AS y, CAST(quarter(order_date) AS INTEGER) AS q,
             CAST(month(order_date) AS INTEGER) AS m, unit_price * quantity * (1 - discount) AS r FROM fact)
SELECT CASE GROUPING(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       y AS year, q AS quarter, m AS month, COALESCE(SUM(r), 0) AS revenue, COUNT(*) AS lines
FROM x GROUP BY ROLLUP (y, q, m)
