WITH entries AS (SELECT * FROM salaries JOIN employees ON id = employee_id),
findings AS (
    SELECT id AS employee_id, 'no_salary' AS finding
    FROM employees ANTI JOIN salaries ON id = salaries.employee_id
    UNION ALL
    SELECT id, 'first_salary_differs'
    FROM (SELECT * FROM entries QUALIFY effective_date = min(effective_date) OVER (PARTITION BY id))
    GROUP BY id HAVING NOT bool_or(salary = first_salary)
    UNION ALL
    SELECT id, 'before_hire' FROM entries WHERE effective_date < hire_date
    UNION ALL
    SELECT id, 'future_dated' FROM entries WHERE effective_date > DATE '2025-04-04'
    UNION ALL
    SELECT id, 'not_positive' FROM entries WHERE salary <= 0
    UNION ALL
    SELECT id, 'same_day_conflict' FROM entries
    GROUP BY id, effective_date HAVING count(DISTINCT salary) > 1
    UNION ALL
    SELECT id, 'repeated_row' FROM entries
    QUALIFY row_number() OVER (PARTITION BY id, effective_date, salary) > 1
)
SELECT employee_id, finding, count(*) AS occurrences FROM findings GROUP BY ALL
