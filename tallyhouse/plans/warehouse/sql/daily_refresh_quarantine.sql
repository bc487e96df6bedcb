SELECT DATE '2025-04-04' AS report_date, * FROM (
-- include: faulty_values
)
UNION ALL
SELECT DATE '2025-04-03', * FROM (
    WITH shop_users AS (SELECT * FROM user_extracts WHERE extract_date = '2025-04-03'),
    shop_transactions AS (FROM main.shop_transactions WHERE arrived_at < '2025-04-03'),
    membership_purchases AS (FROM main.membership_purchases WHERE arrived_at < '2025-04-03'),
    user_activity AS (FROM main.user_activity WHERE arrived_at < '2025-04-03')
    SELECT * FROM (
-- include: faulty_values
    )
)
