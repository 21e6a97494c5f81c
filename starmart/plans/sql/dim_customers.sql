-- Customer dimension: analytic columns of each customer row.
SELECT customer_id, company_name, city, region, country FROM src_customers
