-- uses: staged_rows
SELECT cell_id, workbook, sheet_name, unnest(names) AS column_name, unnest(fields) AS field_value
FROM staged_rows
