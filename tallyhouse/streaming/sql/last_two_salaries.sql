SELECT
    employee_id,
    pay[1] AS current_salary,
    latest AS effective_date,
    pay[2] AS previous_salary,
    (pay[1]::BIGINT - pay[2]) / nullif(pay[2], 0) * 100 AS increase_pct
FROM (
    SELECT
        employee_id,
        max(effective_date) AS latest,
        list(salary ORDER BY effective_date DESC, salary DESC) AS pay
    FROM salaries WHERE employee_id IS NOT NULL GROUP BY ALL
)
