-- uses: judged_values
SELECT
    table_name,
    row_pos,
    column_name,
    if(malformed, 'malformed', 'missing') AS problem,
    nullif(raw, '') AS raw_value
FROM judged_values
WHERE column_name <> 'phone' AND (malformed OR coalesce(raw, '') = '')
