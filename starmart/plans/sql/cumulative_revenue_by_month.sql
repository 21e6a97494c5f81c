-- Monthly revenue with the running year-to-date total.
WITH fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
),
m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             COALESCE(SUM(unit_price * quantity * (1 - discount)), 0) AS revenue
      FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, month, revenue, SUM(revenue) OVER (PARTITION BY year ORDER BY month) AS ytd_revenue FROM m
