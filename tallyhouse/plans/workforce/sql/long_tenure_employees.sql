SELECT name, date_diff('day', hire_date, DATE '2025-04-04') // 365 AS working_years
FROM employees
WHERE working_years > 5
