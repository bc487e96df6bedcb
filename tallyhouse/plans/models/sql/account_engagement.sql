-- uses: clean_users, clean_transactions, clean_memberships, clean_activity
SELECT
    user_id,
    count(transaction_id) AS total_transactions,
    coalesce(sum(amount), 0)::DECIMAL(18, 3) AS total_spent,
    count(activity_id) AS activity_rows,
    count(membership_id) AS membership_rows
FROM (
    SELECT * FROM clean_users
    UNION ALL BY NAME SELECT * FROM clean_transactions
    UNION ALL BY NAME SELECT * FROM clean_memberships
    UNION ALL BY NAME SELECT * FROM clean_activity
)
GROUP BY user_id
HAVING count(email) > 0
