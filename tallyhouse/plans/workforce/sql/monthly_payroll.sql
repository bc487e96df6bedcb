-- uses: salary_steps
SELECT department_id, month_start, count(*) AS headcount, sum(new_salary)::BIGINT AS salary_total
FROM (
    SELECT
        *,
        unnest(generate_series(
            date_trunc('month', hire_date)::TIMESTAMP, TIMESTAMP '2025-04-01', INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM employees
)
ASOF JOIN salary_steps ON id = employee_id AND month_start >= effective_date
WHERE hire_date <= month_start
GROUP BY ALL
