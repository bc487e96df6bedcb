-- uses: accounts
SELECT user_id FROM accounts
UNION
SELECT user_id::BIGINT FROM app_users
WHERE regexp_full_match(user_id, '[0-9]{1,18}') AND name <> '' AND email <> ''
