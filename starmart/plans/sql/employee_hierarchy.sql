-- Each employee's chain to its top manager, walked one step at a time.
WITH RECURSIVE walk(start_id, cur, depth, path, state) AS (
    SELECT employee_id, employee_id, 0, [employee_id], NULL::VARCHAR FROM src_employees
    UNION ALL
    SELECT w.start_id, e.employee_id, w.depth + 1, list_append(w.path, e.employee_id),
           CASE WHEN list_contains(w.path, e.employee_id) THEN 'cycle' END
    FROM walk w JOIN src_employees c ON c.employee_id = w.cur
    JOIN src_employees e ON e.employee_id = c.reports_to
    WHERE w.state IS NULL
),
ends AS (
    SELECT w.start_id, w.cur, w.depth, w.state, c.reports_to,
           row_number() OVER (PARTITION BY w.start_id ORDER BY w.depth DESC) AS rn
    FROM walk w JOIN src_employees c ON c.employee_id = w.cur
)
SELECT start_id AS employee_id,
       CASE WHEN state = 'cycle' THEN NULL ELSE cur END AS top_id,
       CAST(CASE WHEN state = 'cycle' THEN NULL ELSE depth END AS INTEGER) AS depth,
       CASE WHEN state = 'cycle' THEN 'cycle' WHEN reports_to IS NULL THEN 'ok' ELSE 'missing_manager' END AS status
FROM ends WHERE rn = 1
