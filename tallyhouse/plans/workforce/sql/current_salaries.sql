SELECT employee_id, salary, effective_date
FROM salaries
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, salary DESC) = 1
