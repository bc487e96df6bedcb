-- uses: accounts, contact_snapshots
SELECT
    user_id,
    CASE
        WHEN past.name IS NULL THEN 'insert'
        WHEN today.name IS NULL THEN 'delete'
        WHEN today.name = past.name AND today.email = past.email
            AND today.phone IS NOT DISTINCT FROM past.phone THEN 'unchanged'
        ELSE 'update'
    END AS change_type,
    today.name,
    today.email,
    today.phone,
    past.name AS name_old,
    past.email AS email_old,
    past.phone AS phone_old
FROM accounts AS today
FULL JOIN (
    SELECT * FROM contact_snapshots WHERE taken_at = (SELECT max(extract_date) FROM user_extracts)
) AS past USING (user_id)
