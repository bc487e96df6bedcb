-- uses: clean_users, clean_transactions
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_transactions) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT
        user_id,
        DATE '2025-04-04' - max(transaction_time)::DATE AS recency_days,
        count(*) AS total_transactions,
        sum(amount)::DECIMAL(18, 3) AS total_spent
    FROM clean_transactions
    SEMI JOIN clean_users USING (user_id)
    GROUP BY user_id
)
