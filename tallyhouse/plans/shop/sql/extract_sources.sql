-- uses: judged_values, text_columns
SELECT
    table_name,
    count(row_pos) AS rows_read,
    count(*) FILTER (lacking) AS rows_missing,
    count(*) FILTER (NOT lacking AND broken) AS rows_malformed,
    count(*) FILTER (NOT lacking AND NOT broken) AS rows_clean
FROM (SELECT DISTINCT table_name FROM text_columns)
LEFT JOIN (
    SELECT
        table_name,
        row_pos,
        bool_or(coalesce(raw, '') = '' AND column_name <> 'phone') AS lacking,
        bool_or(malformed) AS broken
    FROM judged_values
    GROUP BY ALL
) USING (table_name)
GROUP BY ALL
