-- uses: load_user_profiling, load_transaction_summary
SELECT
    'user_profiling' AS table_name,
    user_id::VARCHAR AS natural_key,
    total_spent AS amount,
    effective_start_date AS opened_at,
    effective_end_date AS closed_at
FROM load_user_profiling
UNION ALL
SELECT
    'transaction_summary', membership_type, total_amount, effective_start_date, effective_end_date
FROM load_transaction_summary
