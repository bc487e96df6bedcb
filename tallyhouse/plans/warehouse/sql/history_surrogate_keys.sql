-- uses: contact_history_backfill
SELECT
    row_number() OVER (ORDER BY effective_start_date, user_id) AS user_sk,
    user_id,
    effective_start_date
FROM contact_history_backfill
