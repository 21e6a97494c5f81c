-- Calendar over the whole years spanned by the order dates.
WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM src_orders),
days AS (
    SELECT CAST(unnest(generate_series(CAST(date_trunc('year', lo) AS TIMESTAMP),
                                       CAST(make_date(year(hi), 12, 31) AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS d
    FROM b WHERE lo IS NOT NULL
)
SELECT d AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, strftime(d, '%B') AS month_name, strftime(d, '%a') AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend, CAST(quarter(d) AS INTEGER) AS quarter
FROM days
