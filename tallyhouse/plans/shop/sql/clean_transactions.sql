SELECT
    row_pos,
    arrived_at,
    transaction_id,
    try_cast(user_id AS BIGINT) AS user_id,
    try_cast(transaction_amount AS DECIMAL(18, 3)) AS amount,
    try_cast(transaction_time AS TIMESTAMP) AS transaction_time
FROM shop_transactions
WHERE transaction_id <> ''
    AND regexp_full_match(user_id, '[0-9]{1,18}')
    AND regexp_full_match(transaction_amount, '-?[0-9]{1,9}(\.[0-9]{1,3})?')
    AND regexp_full_match(transaction_time, '(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
    AND try_cast(transaction_time AS TIMESTAMP) IS NOT NULL
