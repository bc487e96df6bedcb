-- uses: csv_typed_read
SELECT line_id, delivery, file_name, column_name
FROM csv_typed_read
JOIN (
    VALUES
        ('departments.csv', 'id'),
        ('departments.csv', 'name'),
        ('employees.csv', 'id'),
        ('employees.csv', 'name'),
        ('employees.csv', 'department_id'),
        ('employees.csv', 'first_salary'),
        ('employees.csv', 'hire_date'),
        ('salaries.csv', 'salary'),
        ('salaries.csv', 'effective_date')
) AS mandatory (file_name, column_name) USING (file_name)
WHERE NOT malformed AND CASE
    WHEN column_name = 'id' THEN id IS NULL
    WHEN column_name = 'name' THEN name IS NULL
    WHEN column_name = 'department_id' THEN department_id IS NULL
    WHEN column_name LIKE '%salary' THEN salary IS NULL
    ELSE record_date IS NULL
END
