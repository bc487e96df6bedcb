SELECT name, employee_id, (pay[1] - pay[2]) / nullif(pay[2], 0) * 100 AS increase_pct
FROM (
    SELECT employee_id, list(salary::BIGINT ORDER BY effective_date DESC, salary DESC) AS pay
    FROM salaries
    GROUP BY employee_id
    HAVING count(*) > 1
)
JOIN employees ON id = employee_id
