WITH owners AS (
    SELECT table_name, try_cast(regexp_extract(user_id, '^[0-9]{1,18}$') AS BIGINT) AS owner_id
    FROM (
        SELECT 'shop_users' AS table_name, user_id FROM shop_users
        UNION ALL SELECT 'user_extracts', user_id FROM user_extracts
        UNION ALL SELECT 'shop_transactions', user_id FROM shop_transactions
        UNION ALL SELECT 'membership_purchases', user_id FROM membership_purchases
        UNION ALL SELECT 'user_activity', user_id FROM user_activity
    )
),
judged AS (
    SELECT
        *,
        owner_id IS NOT NULL
            AND bool_or(table_name = 'user_extracts') OVER (PARTITION BY owner_id)
            AND NOT bool_or(table_name = 'shop_users') OVER (PARTITION BY owner_id) AS erased
    FROM owners
)
SELECT
    table_name,
    count(erased) AS rows_before,
    count(*) FILTER (erased) AS rows_erased,
    count(DISTINCT owner_id) FILTER (erased) AS users_erased,
    count(*) FILTER (NOT erased) AS rows_after
FROM (
    VALUES ('user_extracts'), ('shop_transactions'), ('membership_purchases'), ('user_activity')
) AS listed (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY ALL
