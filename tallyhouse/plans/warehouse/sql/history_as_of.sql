-- uses: contact_history_backfill
SELECT as_of, user_id, name, email, phone, effective_start_date
FROM (
    SELECT *, unnest(['2024-08-01', '2025-01-15', '2025-04-04'])::TIMESTAMP AS as_of
    FROM contact_history_backfill
)
WHERE effective_start_date <= as_of AND (is_active OR as_of < effective_end_date)
