-- uses: paid_employees
SELECT
    employee_id,
    department_id,
    salary,
    rank() OVER (PARTITION BY department_id ORDER BY salary DESC) AS department_rank,
    rank() OVER (ORDER BY salary DESC) AS company_rank,
    salary / nullif(avg(salary) OVER (PARTITION BY department_id), 0) AS ratio_to_mean
FROM paid_employees
