-- uses: clean_transactions, clean_activity
SELECT user_id, NOT bool_or(days_on BETWEEN 0 AND 89) AS churned
FROM (
    SELECT user_id, transaction_time::DATE - DATE '2025-01-04' AS days_on FROM clean_transactions
    UNION ALL
    SELECT user_id, activity_date::DATE - DATE '2025-01-04' FROM clean_activity
)
GROUP BY user_id
HAVING bool_or(days_on BETWEEN -180 AND -1)
