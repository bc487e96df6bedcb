SELECT 'shop_users' AS table_name, row_pos, column_name, raw FROM shop_users
UNPIVOT INCLUDE NULLS (raw FOR column_name IN (user_id, name, email, phone))
UNION ALL
SELECT 'shop_transactions', row_pos, column_name, raw FROM shop_transactions
UNPIVOT INCLUDE NULLS (
    raw FOR column_name IN (transaction_id, user_id, transaction_amount, transaction_time)
)
UNION ALL
SELECT 'membership_purchases', row_pos, column_name, raw FROM membership_purchases
UNPIVOT INCLUDE NULLS (
    raw FOR column_name IN (membership_id, user_id, membership_type, purchase_date, expiry_date)
)
UNION ALL
SELECT 'user_activity', row_pos, column_name, raw FROM user_activity
UNPIVOT INCLUDE NULLS (raw FOR column_name IN (activity_id, user_id, activity_type, activity_date))
UNION ALL
SELECT 'mdr_data', row_pos, column_name, raw FROM mdr_data
UNPIVOT INCLUDE NULLS (raw FOR column_name IN (membership_type, mdr_percentage))
