-- uses: profiles_by_run
WITH earlier AS (SELECT * EXCLUDE (run_time) FROM profiles_by_run WHERE run_time = '2025-04-01'),
today AS (SELECT * EXCLUDE (run_time) FROM profiles_by_run WHERE run_time = '2025-04-04')
SELECT
    today.*,
    CASE
        WHEN earlier.name IS NULL THEN 'insert'
        WHEN today IS DISTINCT FROM earlier THEN 'update'
        ELSE 'unchanged'
    END AS change_type
FROM today
LEFT JOIN earlier USING (user_id)
