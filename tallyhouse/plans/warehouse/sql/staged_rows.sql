WITH sheets AS (
    SELECT
        workbook,
        sheet_name,
        string_split(lower(first(cell ORDER BY cell_id) FILTER (row_no = 1)), ',') AS names,
        coalesce(max(len(string_split(cell, ','))) FILTER (row_no <> 1), 0) AS widest
    FROM sheet_cells
    GROUP BY workbook, sheet_name
)
SELECT cell_id, workbook, sheet_name, names, string_split(cell, ',') AS fields
FROM sheet_cells
JOIN sheets USING (workbook, sheet_name)
WHERE row_no <> 1 AND len(list_distinct(names)) = len(names) AND widest <= len(names)
