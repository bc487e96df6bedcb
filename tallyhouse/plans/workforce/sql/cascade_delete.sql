WITH closed AS (SELECT id FROM departments WHERE starts_with(name, 'Orvane')),
dismissed AS (SELECT id FROM employees WHERE department_id IN (SELECT id FROM closed))
SELECT
    'departments' AS table_name, id, name,
    NULL::BIGINT AS department_id, NULL::INTEGER AS salary, NULL::DATE AS record_date
FROM departments ANTI JOIN closed USING (id)
UNION ALL
SELECT 'employees', id, name, department_id, first_salary, hire_date
FROM employees ANTI JOIN dismissed USING (id)
UNION ALL
SELECT 'salaries', employee_id, NULL, NULL, salary, effective_date
FROM salaries ANTI JOIN dismissed ON id = employee_id
