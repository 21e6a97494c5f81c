WITH entries AS (SELECT DISTINCT * FROM order_line_loads),
bad AS (SELECT DISTINCT load_id FROM entries
        WHERE order_id NOT IN (SELECT order_id FROM src_orders) OR product_id NOT IN (SELECT product_id FROM src_products)),
-- The last entry of a line in a load decides.
last AS (SELECT * FROM entries WHERE load_id NOT IN (SELECT load_id FROM bad)
         QUALIFY row_number() OVER (PARTITION BY order_id, line_no, load_id ORDER BY entry_no DESC) = 1),
steps AS (SELECT load_id, NOT coalesce(cancelled, false) AS there, {'p': product_id, 'u': unit_price, 'q': quantity, 'd': discount} AS now,
                 coalesce(lag(NOT coalesce(cancelled, false)) OVER w, false) AS was_there,
                 lag({'p': product_id, 'u': unit_price, 'q': quantity, 'd': discount}) OVER w AS before
          FROM last WINDOW w AS (PARTITION BY order_id, line_no ORDER BY load_id)),
effects AS (SELECT load_id, count(*) FILTER (there AND NOT was_there) AS added, count(*) FILTER (was_there AND NOT there) AS removed,
                   count(*) FILTER (there AND was_there AND now IS DISTINCT FROM before) AS changed
            FROM steps GROUP BY load_id)
SELECT load_id, load_id IN (SELECT load_id FROM bad) AS refused, count(*) AS entries,
       coalesce(any_value(added), 0) AS added, coalesce(any_value(removed), 0) AS removed, coalesce(any_value(changed), 0) AS changed
FROM entries LEFT JOIN effects USING (load_id) GROUP BY load_id
