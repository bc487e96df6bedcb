-- uses: check_not_null, check_unique, check_foreign_key
SELECT delivery, file_name, fault, count(*) AS faults, min(line_no) AS first_line_no
FROM (
    SELECT line_id, 'malformed_line' AS fault FROM csv_typed_read WHERE malformed
    UNION ALL SELECT line_id, 'missing_value' FROM check_not_null
    UNION ALL SELECT line_id, 'missing_parent' FROM check_foreign_key
)
JOIN hr_csv_lines USING (line_id)
GROUP BY ALL
UNION ALL
SELECT delivery, file_name, 'repeated_key', count(*), min(first_line_no)
FROM check_unique
GROUP BY ALL
