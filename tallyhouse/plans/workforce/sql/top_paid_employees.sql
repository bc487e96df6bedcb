-- uses: paid_employees
SELECT employee_id, paid.name AS employee_name, departments.name AS department_name, salary
FROM paid_employees AS paid
JOIN departments ON departments.id = department_id
QUALIFY row_number() OVER (ORDER BY salary DESC, employee_id) <= 5
