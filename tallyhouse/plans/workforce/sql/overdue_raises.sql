-- uses: paid_employees
SELECT
    employee_id,
    paid.name AS employee_name,
    departments.name AS department_name,
    date_diff('day', hire_date, DATE '2025-04-04') // 365 AS working_years,
    salary,
    effective_date,
    avg(salary) OVER (PARTITION BY department_id) AS department_avg
FROM paid_employees AS paid
JOIN departments ON departments.id = department_id
QUALIFY hire_date <= DATE '2025-04-04' - 2190
    AND effective_date <= DATE '2025-04-04' - 730
    AND salary < department_avg
