SELECT row_number() OVER (ORDER BY employee_id NULLS LAST, recency) AS sort_position, *
FROM (
    SELECT
        employee_id, salary, effective_date,
        row_number() OVER (
            PARTITION BY employee_id ORDER BY effective_date DESC, salary DESC
        ) AS recency
    FROM salaries
)
