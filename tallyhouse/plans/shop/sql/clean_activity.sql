SELECT * REPLACE (
    try_cast(user_id AS BIGINT) AS user_id, try_cast(activity_date AS TIMESTAMP) AS activity_date
)
FROM user_activity
WHERE activity_id <> ''
    AND activity_type <> ''
    AND regexp_full_match(user_id, '[0-9]{1,18}')
    AND regexp_full_match(activity_date, '(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
    AND try_cast(activity_date AS TIMESTAMP) IS NOT NULL
