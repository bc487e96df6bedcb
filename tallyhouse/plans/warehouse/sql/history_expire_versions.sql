-- uses: contact_history_backfill, clean_activity
SELECT * REPLACE (
    if(expired_now, TIMESTAMP '2025-04-04', effective_end_date) AS effective_end_date,
    is_active AND NOT expired_now AS is_active
)
FROM (
    SELECT
        *,
        is_active AND user_id NOT IN (
            SELECT user_id FROM clean_activity WHERE activity_date >= TIMESTAMP '2024-04-04'
        ) AS expired_now
    FROM contact_history_backfill
)
