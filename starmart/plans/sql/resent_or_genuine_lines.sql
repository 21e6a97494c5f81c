SELECT order_id, product_id, count(*) AS deliveries, count(DISTINCT line_no) AS lines,
       count(*) - count(DISTINCT {'l': line_no, 'u': unit_price, 'q': quantity, 'd': discount, 'c': coalesce(cancelled, false)}) AS resent,
       count(DISTINCT {'l': line_no, 'u': unit_price, 'q': quantity, 'd': discount, 'c': coalesce(cancelled, false)}) - count(DISTINCT line_no) AS corrected
FROM order_line_loads GROUP BY order_id, product_id HAVING count(*) > 1
