SELECT * REPLACE (
    try_cast(user_id AS BIGINT) AS user_id,
    try_cast(purchase_date AS TIMESTAMP) AS purchase_date,
    try_cast(expiry_date AS TIMESTAMP) AS expiry_date
)
FROM membership_purchases
WHERE membership_id <> ''
    AND membership_type <> ''
    AND regexp_full_match(user_id, '[0-9]{1,18}')
    AND regexp_full_match(purchase_date, '(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
    AND try_cast(purchase_date AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(expiry_date, '(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
    AND try_cast(expiry_date AS TIMESTAMP) IS NOT NULL
