-- uses: salary_steps
SELECT
    department_id,
    year(effective_date)::INTEGER AS review_year,
    count(*) AS reviews,
    count(*) FILTER (new_salary > old_salary) AS raises,
    count(*) FILTER (new_salary < old_salary) AS cuts,
    median((new_salary::BIGINT - old_salary) / nullif(old_salary, 0) * 100) AS median_change_pct
FROM salary_steps
JOIN employees ON id = employee_id
WHERE old_salary IS NOT NULL
GROUP BY ALL
