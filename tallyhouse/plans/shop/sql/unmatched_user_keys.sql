-- uses: clean_users, clean_transactions, clean_memberships, clean_activity
SELECT
    user_id,
    if(count(email) > 0, 'no_facts', 'no_user') AS finding,
    count(transaction_id) AS transaction_rows,
    count(membership_id) AS membership_rows,
    count(activity_id) AS activity_rows,
    coalesce(sum(amount), 0)::DECIMAL(18, 3) AS total_amount
FROM (
    SELECT * FROM clean_users
    UNION ALL BY NAME SELECT * FROM clean_transactions
    UNION ALL BY NAME SELECT * FROM clean_memberships
    UNION ALL BY NAME SELECT * FROM clean_activity
)
GROUP BY user_id
HAVING count(email) IN (0, count(*))
