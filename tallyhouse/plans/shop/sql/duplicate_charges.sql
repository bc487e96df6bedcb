-- uses: clean_transactions
SELECT
    transaction_id,
    lag(transaction_id) OVER same_charge AS previous_transaction_id,
    user_id,
    amount,
    transaction_time,
    date_diff('second', lag(transaction_time) OVER same_charge, transaction_time) AS seconds_apart
FROM (
    SELECT * FROM clean_transactions
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY transaction_id)
)
WHERE amount > 0
WINDOW same_charge AS (PARTITION BY user_id, amount ORDER BY transaction_time, row_pos)
QUALIFY seconds_apart <= 60
