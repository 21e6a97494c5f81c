WITH sales AS (SELECT year(order_date)::INT AS year, customer_id, coalesce(sum(unit_price * quantity * (1 - discount)), 0.0) AS revenue
               FROM src_order_details JOIN src_orders USING (order_id) WHERE order_date IS NOT NULL GROUP BY ALL),
years AS (SELECT unnest(range(min(year), max(year) + 1))::INT AS year FROM sales),
pairs AS (SELECT y.year, b.revenue AS before, n.revenue AS now, b.year IS NULL AS is_new, n.year IS NULL AS is_gone
          FROM years y, (SELECT DISTINCT customer_id FROM sales) c
          LEFT JOIN sales b ON b.year = y.year - 1 AND b.customer_id IS NOT DISTINCT FROM c.customer_id
          LEFT JOIN sales n ON n.year = y.year AND n.customer_id IS NOT DISTINCT FROM c.customer_id)
SELECT year, coalesce(sum(before), 0.0) AS revenue_before, coalesce(sum(now) FILTER (is_new), 0.0) AS gained,
       coalesce(sum(before) FILTER (is_gone), 0.0) AS lost,
       coalesce(sum(now - before) FILTER (now > before), 0.0) AS grown, coalesce(sum(before - now) FILTER (now < before), 0.0) AS shrunk,
       coalesce(sum(now), 0.0) AS revenue
FROM pairs GROUP BY year
