-- uses: csv_typed_read
SELECT line_id, delivery, file_name, column_name, missing_id
FROM (
    SELECT
        *, 'department_id' AS column_name, department_id AS missing_id, 'departments.csv' AS home
    FROM csv_typed_read WHERE file_name = 'employees.csv'
    UNION ALL
    SELECT *, 'employee_id', id, 'employees.csv'
    FROM csv_typed_read WHERE file_name = 'salaries.csv'
) AS child
WHERE missing_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM csv_typed_read AS parent
    WHERE parent.delivery = child.delivery AND parent.file_name = home AND parent.id = missing_id
)
