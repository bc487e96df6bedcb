-- uses: staged_records
WITH shop_users AS (
    SELECT row_pos, user_id, name, email, phone FROM staged_records WHERE sheet_name = 'users'
),
shop_transactions AS (
    SELECT row_pos, arrived_at, transaction_id, user_id, transaction_amount, transaction_time
    FROM staged_records WHERE sheet_name = 'transactions'
),
membership_purchases AS (
    SELECT row_pos, membership_id, user_id, membership_type, purchase_date, expiry_date
    FROM staged_records WHERE sheet_name = 'membership_purchases'
),
user_activity AS (
    SELECT row_pos, activity_id, user_id, activity_type, activity_date
    FROM staged_records WHERE sheet_name = 'user_activity'
)
SELECT * FROM (
-- include: account_profiles
)
