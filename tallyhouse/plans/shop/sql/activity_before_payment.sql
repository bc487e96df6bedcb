-- uses: clean_transactions, clean_activity
SELECT
    sale.row_pos,
    sale.user_id,
    transaction_time,
    activity_id,
    activity_type,
    date_diff('second', activity_date, transaction_time) AS seconds_before
FROM clean_transactions AS sale
LEFT JOIN clean_activity AS seen
    ON seen.user_id = sale.user_id
    AND activity_date < transaction_time AND activity_date >= transaction_time - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY sale.row_pos ORDER BY activity_date DESC, seen.row_pos) = 1
