-- uses: current_salaries
SELECT
    id AS employee_id,
    first_salary,
    salary AS current_salary,
    date_diff('day', hire_date, DATE '2025-04-04') AS tenure_days,
    (salary::BIGINT - first_salary) / nullif(first_salary, 0) * 100 AS growth_pct,
    CASE WHEN salary > 0 AND first_salary > 0 AND tenure_days >= 365
        THEN (pow(salary / first_salary, 365 / tenure_days) - 1) * 100
    END AS yearly_growth_pct
FROM employees
LEFT JOIN current_salaries ON current_salaries.employee_id = id
