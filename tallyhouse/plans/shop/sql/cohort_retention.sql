-- uses: clean_transactions
WITH cohorts AS (
    SELECT
        user_id,
        date_trunc('month', min(transaction_time))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', min(transaction_time))) AS cohort_size
    FROM clean_transactions
    GROUP BY user_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, transaction_time::DATE)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT user_id) AS payers,
    sum(amount)::DECIMAL(18, 3) AS total_amount,
    payers / cohort_size AS retention
FROM clean_transactions
JOIN cohorts USING (user_id)
GROUP BY 1, 2, 3
