SELECT
    employee_id,
    effective_date,
    max(salary) AS new_salary,
    lag(max(salary)) OVER (PARTITION BY employee_id ORDER BY effective_date) AS old_salary
FROM salaries
WHERE employee_id IS NOT NULL
GROUP BY employee_id, effective_date
