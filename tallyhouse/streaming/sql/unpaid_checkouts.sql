-- uses: clean_activity, clean_transactions
SELECT row_pos, activity_id, user_id, activity_date AS checkout_time
FROM clean_activity AS seen
WHERE activity_type = 'checkout' AND NOT EXISTS (
    SELECT 1 FROM clean_transactions AS sale
    WHERE sale.user_id = seen.user_id AND amount > 0
        AND transaction_time BETWEEN activity_date AND activity_date + INTERVAL 1800 SECOND
)
