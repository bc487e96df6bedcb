-- uses: clean_transactions
SELECT
    user_id,
    sum(if(transaction_time::DATE BETWEEN '2025-01-04' AND '2025-04-03', amount, 0))::DECIMAL(18, 3)
        AS actual_spend
FROM clean_transactions
WHERE amount > 0
GROUP BY user_id
HAVING min(transaction_time) < '2025-01-04'
