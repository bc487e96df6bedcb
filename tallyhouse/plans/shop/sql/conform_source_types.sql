SELECT
    row_pos,
    nullif(transaction_id, '') AS transaction_id,
    coalesce(try_cast(regexp_extract(user_id, '^(-?\d{1,18})(\.\d+)?$', 1) AS BIGINT), 0)
        AS user_id,
    amount AS transaction_amount,
    paid_at AS transaction_time,
    amount IS NOT NULL AND (paid_at IS NOT NULL OR no_time) AS strict_ok
FROM (
    SELECT
        *,
        try_cast(
            regexp_extract(coalesce(nullif(transaction_amount, ''), '0'), '^-?\d{1,9}(\.\d{1,3})?$')
            AS DECIMAL(18, 3)
        ) AS amount,
        try_cast(
            regexp_extract(
                transaction_time, '^(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?$'
            ) AS TIMESTAMP
        ) AS paid_at,
        coalesce(transaction_time, '') = '' AS no_time
    FROM shop_transactions
)
