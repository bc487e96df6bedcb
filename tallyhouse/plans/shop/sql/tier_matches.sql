-- uses: clean_transactions, clean_memberships, clean_rates
SELECT
    clean_transactions.row_pos,
    membership_type,
    amount::DECIMAL(28, 3) AS amount,
    rate,
    (SELECT arg_min(rate, row_pos) FROM clean_rates) AS first_rate
FROM clean_transactions
JOIN clean_memberships USING (user_id)
JOIN clean_rates USING (membership_type)
