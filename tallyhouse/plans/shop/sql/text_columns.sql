SELECT table_name, unnest(string_split(names, ' ')) AS column_name
FROM (
    VALUES
        ('shop_users', 'user_id name email phone'),
        ('shop_transactions', 'transaction_id user_id transaction_amount transaction_time'),
        ('membership_purchases', 'membership_id user_id membership_type purchase_date expiry_date'),
        ('user_activity', 'activity_id user_id activity_type activity_date'),
        ('mdr_data', 'membership_type mdr_percentage')
) AS listed (table_name, names)
