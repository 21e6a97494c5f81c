-- Employee dimension with first name, a space and last name (null if either is null).
SELECT employee_id, first_name || ' ' || last_name AS employee_name, title, hire_date FROM src_employees
