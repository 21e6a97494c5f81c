-- Freight totals and averages per shipper and ship country over distinct orders.
WITH o AS (SELECT DISTINCT order_id, ship_via AS shipper_id, ship_country, freight FROM src_orders)
SELECT o.shipper_id, any_value(s.company_name) AS company_name, o.ship_country, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE o.freight IS NULL) AS orders_without_freight,
       COALESCE(SUM(o.freight), 0) AS freight, AVG(o.freight) AS avg_freight
FROM o LEFT JOIN src_shippers s ON o.shipper_id = s.shipper_id
GROUP BY o.shipper_id, o.ship_country
