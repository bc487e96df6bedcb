-- uses: staged_rows
SELECT
    sheet_name,
    cell_id AS row_pos,
    NULL::TIMESTAMP AS arrived_at,
    fields[list_position(names, 'user_id')] AS user_id,
    fields[list_position(names, 'name')] AS name,
    fields[list_position(names, 'email')] AS email,
    fields[list_position(names, 'phone')] AS phone,
    fields[list_position(names, 'transaction_id')] AS transaction_id,
    fields[list_position(names, 'transaction_amount')] AS transaction_amount,
    coalesce(
        fields[list_position(names, 'timestamp')], fields[list_position(names, 'transaction_time')]
    ) AS transaction_time,
    fields[list_position(names, 'membership_id')] AS membership_id,
    fields[list_position(names, 'membership_type')] AS membership_type,
    fields[list_position(names, 'purchase_date')] AS purchase_date,
    fields[list_position(names, 'expiry_date')] AS expiry_date,
    fields[list_position(names, 'activity_id')] AS activity_id,
    fields[list_position(names, 'activity_type')] AS activity_type,
    fields[list_position(names, 'activity_date')] AS activity_date
FROM staged_rows
