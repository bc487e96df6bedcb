-- uses: clean_transactions
SELECT row_pos, transaction_id, user_id, transaction_time, amount FROM clean_transactions
