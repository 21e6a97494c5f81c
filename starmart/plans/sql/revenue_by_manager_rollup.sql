-- Own revenue and the revenue and size of the team beneath each employee, through all levels.
WITH RECURSIVE fact AS (
    SELECT d.order_id, o.customer_id, o.employee_id, o.ship_via AS shipper_id, d.product_id,
           o.order_date, d.unit_price, d.quantity, d.discount
    FROM src_order_details d JOIN src_orders o ON d.order_id = o.order_id
),
own AS (SELECT e.employee_id,
               COALESCE((SELECT SUM(unit_price * quantity * (1 - discount)) FROM fact f
                         WHERE f.employee_id = e.employee_id), 0) AS own_revenue
        FROM src_employees e),
chain(member, boss, path) AS (
    SELECT employee_id, employee_id, [employee_id] FROM src_employees
    UNION ALL
    SELECT c.member, e.employee_id, list_append(c.path, e.employee_id)
    FROM chain c JOIN src_employees b ON b.employee_id = c.boss
    JOIN src_employees e ON e.employee_id = b.reports_to
    WHERE NOT list_contains(c.path, e.employee_id)
),
team AS (SELECT DISTINCT boss, member FROM chain)
SELECT o.employee_id, o.own_revenue, SUM(m.own_revenue) AS team_revenue, COUNT(*) AS team_size
FROM own o JOIN team t ON t.boss = o.employee_id JOIN own m ON m.employee_id = t.member
GROUP BY o.employee_id, o.own_revenue
