-- uses: clean_users, user_figures
SELECT * EXCLUDE (row_pos) REPLACE (
    coalesce(total_transactions, 0) AS total_transactions,
    coalesce(total_spent, 0) AS total_spent,
    coalesce(basic_membership_duration_days, 0) AS basic_membership_duration_days,
    coalesce(premium_membership_duration_days, 0) AS premium_membership_duration_days
)
FROM clean_users
LEFT JOIN user_figures USING (user_id)
