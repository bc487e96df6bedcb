-- uses: contact_history_backfill
WITH handovers AS (
    SELECT
        coalesce(opened.user_id, closed.user_id) AS user_id,
        coalesce(opened.effective_start_date, closed.effective_end_date) AS changed_at,
        [closed.name, closed.email, closed.phone] AS old_values,
        [opened.name, opened.email, opened.phone] AS new_values
    FROM contact_history_backfill AS closed
    FULL JOIN contact_history_backfill AS opened
        ON opened.user_id = closed.user_id
        AND opened.effective_start_date = closed.effective_end_date
)
SELECT * FROM (
    SELECT
        user_id,
        changed_at,
        unnest(['name', 'email', 'phone']) AS change_type,
        unnest(old_values) AS old_value,
        unnest(new_values) AS new_value
    FROM handovers
    WHERE old_values[1] IS NOT NULL AND new_values[1] IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT
    user_id,
    changed_at,
    CASE
        WHEN new_values[1] IS NULL THEN 'deleted'
        WHEN changed_at = min(changed_at) OVER (PARTITION BY user_id) THEN 'created'
        ELSE 'restored'
    END,
    NULL,
    NULL
FROM handovers
WHERE changed_at IS NOT NULL AND (old_values[1] IS NULL OR new_values[1] IS NULL)
