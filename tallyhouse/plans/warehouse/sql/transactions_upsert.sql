-- uses: clean_transactions
SELECT
    transaction_id,
    user_id,
    amount,
    transaction_time,
    arrived_at,
    min(arrived_at) OVER (PARTITION BY transaction_id) AS first_arrived_at
FROM clean_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, row_pos DESC) = 1
