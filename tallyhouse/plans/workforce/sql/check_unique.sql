-- uses: csv_typed_read
SELECT
    delivery, file_name, column_name, key_value,
    count(*) AS occurrences,
    min(line_no) AS first_line_no
FROM (
    SELECT line_id, 'id' AS column_name, id::VARCHAR AS key_value
    FROM csv_typed_read WHERE file_name <> 'salaries.csv'
    UNION ALL
    SELECT line_id, 'name', name FROM csv_typed_read WHERE file_name = 'departments.csv'
)
JOIN hr_csv_lines USING (line_id)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
