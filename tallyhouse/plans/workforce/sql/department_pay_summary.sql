-- uses: current_salaries
SELECT
    departments.id AS department_id,
    departments.name,
    count(employees.id) AS headcount,
    count(salary) AS paid_employees,
    coalesce(sum(salary), 0)::BIGINT AS salary_total,
    min(salary) AS min_salary,
    max(salary) AS max_salary,
    avg(salary) AS avg_salary,
    median(salary::DOUBLE) AS median_salary
FROM departments
LEFT JOIN employees ON employees.department_id = departments.id
LEFT JOIN current_salaries ON employee_id = employees.id
GROUP BY departments.id, departments.name
