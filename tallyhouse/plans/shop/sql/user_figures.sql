-- uses: clean_transactions, clean_memberships, clean_activity
SELECT
    user_id,
    min(transaction_time) AS first_transaction_date,
    max(transaction_time) AS last_transaction_date,
    count(transaction_id) AS total_transactions,
    coalesce(sum(amount), 0)::DECIMAL(18, 3) AS total_spent,
    first(membership_type ORDER BY expiry_date DESC NULLS LAST, row_pos) AS last_membership,
    max(expiry_date) AS last_membership_expiry_date,
    sum(if(membership_type = 'Basic', term, 0))::BIGINT AS basic_membership_duration_days,
    sum(if(membership_type = 'Premium', term, 0))::BIGINT AS premium_membership_duration_days,
    first(activity_type ORDER BY activity_date DESC NULLS LAST, row_pos) AS last_activity,
    max(activity_date) AS last_activity_date
FROM (
    SELECT * FROM clean_transactions
    UNION ALL BY NAME
    SELECT *, floor(date_diff('second', purchase_date, expiry_date) / 86400) AS term
    FROM clean_memberships
    UNION ALL BY NAME
    SELECT * FROM clean_activity
)
GROUP BY user_id
