-- uses: clean_transactions, history_surrogate_keys
SELECT row_pos, sale.user_id, transaction_time, amount, user_sk, email
FROM clean_transactions AS sale
LEFT JOIN (
    SELECT * FROM contact_history_backfill
    JOIN history_surrogate_keys USING (user_id, effective_start_date)
) AS contact
    ON contact.user_id = sale.user_id
    AND effective_start_date <= transaction_time
    AND transaction_time < coalesce(effective_end_date, TIMESTAMP '9999-12-31')
