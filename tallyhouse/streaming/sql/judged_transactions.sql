-- uses: clean_transactions
SELECT
    row_pos,
    CASE
        WHEN clean.user_id IS NOT NULL THEN 'clean'
        WHEN raw.transaction_id <> '' AND raw.user_id <> '' AND raw.transaction_amount <> ''
            AND raw.transaction_time <> '' THEN 'malformed'
        ELSE 'missing'
    END AS verdict,
    clean.transaction_id, clean.user_id, clean.amount, clean.transaction_time
FROM shop_transactions AS raw
LEFT JOIN clean_transactions AS clean USING (row_pos)
