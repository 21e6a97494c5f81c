-- Monthly retention of customer cohorts by month of first order.
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM src_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.m) * 12 + month(a.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c ON a.customer_id = c.customer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
