-- uses: clean_transactions, clean_memberships, clean_rates
SELECT
    sale.row_pos,
    sale.user_id,
    transaction_time,
    amount,
    membership_id,
    membership_type,
    round(amount::DECIMAL(28, 3) * rate * 0.01, 3)::DECIMAL(18, 3) AS mdr_fee
FROM clean_transactions AS sale
LEFT JOIN clean_memberships AS term
    ON term.user_id = sale.user_id
    AND purchase_date <= transaction_time AND transaction_time < expiry_date
LEFT JOIN (SELECT membership_type, arg_min(rate, row_pos) AS rate FROM clean_rates GROUP BY ALL)
    USING (membership_type)
QUALIFY row_number() OVER (PARTITION BY sale.row_pos ORDER BY purchase_date DESC, term.row_pos) = 1
