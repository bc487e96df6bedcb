WITH headers AS (
    SELECT workbook, sheet_name, cell_id AS header_id, string_split(lower(cell), ',') AS names
    FROM sheet_cells
    WHERE row_no = 1
    QUALIFY cell_id = min(cell_id) OVER (PARTITION BY workbook, sheet_name)
),
cells AS (
    SELECT *, row_no <> 1 AND len(string_split(cell, ',')) > len(names) AS is_long
    FROM sheet_cells LEFT JOIN headers USING (workbook, sheet_name)
)
SELECT
    workbook,
    sheet_name,
    CASE
        WHEN header_id IS NULL THEN 'no_header'
        WHEN names IS NULL THEN 'null_header'
        WHEN len(list_distinct(names)) < len(names) THEN 'repeated_name'
        WHEN bool_or(is_long) THEN 'long_row'
    END AS reason,
    count(*) FILTER (row_no <> 1) AS data_rows,
    if(reason = 'long_row', count(*) FILTER (is_long), NULL) AS long_rows,
    if(reason = 'long_row', min(row_no) FILTER (is_long), 1) AS first_row_no
FROM cells
GROUP BY workbook, sheet_name, header_id, names
HAVING reason IS NOT NULL
