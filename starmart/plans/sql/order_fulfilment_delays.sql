-- Late, unshipped and mis-dated orders and average days to ship, per shipper and order month.
WITH o AS (SELECT DISTINCT order_id, ship_via AS shipper_id, order_date, required_date, shipped_date FROM src_orders)
SELECT shipper_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE shipped_date > required_date) AS late,
       COUNT(*) FILTER (WHERE shipped_date IS NULL) AS unshipped,
       COUNT(*) FILTER (WHERE shipped_date < order_date) AS shipped_before_order,
       AVG(date_diff('day', order_date, shipped_date)) AS avg_days_to_ship
FROM o GROUP BY 1, 2, 3
