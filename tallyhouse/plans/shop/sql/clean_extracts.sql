SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id, nullif(phone, '') AS phone)
FROM user_extracts
WHERE regexp_full_match(user_id, '[0-9]{1,18}') AND name <> '' AND email <> ''
