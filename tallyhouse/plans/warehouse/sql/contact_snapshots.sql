-- uses: clean_extracts
SELECT user_id, name, email, phone, extract_date::TIMESTAMP AS taken_at
FROM clean_extracts
QUALIFY row_pos = max(row_pos) OVER (PARTITION BY user_id, extract_date)
