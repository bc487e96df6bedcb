-- uses: judged_values, text_columns
SELECT
    table_name,
    column_name,
    count(row_pos) AS row_count,
    count(row_pos) - count(raw) AS null_values,
    count(*) FILTER (raw = '') AS empty_values,
    count(*) FILTER (malformed) AS malformed_values,
    count(DISTINCT nullif(raw, '')) AS distinct_values,
    coalesce(max(length(raw)), 0) AS max_length
FROM text_columns
LEFT JOIN judged_values USING (table_name, column_name)
GROUP BY ALL
