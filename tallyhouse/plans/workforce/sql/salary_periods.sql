-- uses: salary_steps
SELECT
    employee_id,
    new_salary AS salary,
    effective_date AS valid_from,
    lead(effective_date) OVER (PARTITION BY employee_id ORDER BY effective_date) AS valid_to,
    valid_to IS NULL AS is_current
FROM salary_steps
WHERE new_salary IS DISTINCT FROM old_salary
