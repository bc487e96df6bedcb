SELECT row_pos, membership_type, try_cast(mdr_percentage AS DECIMAL(18, 3)) AS rate
FROM mdr_data
WHERE membership_type <> '' AND regexp_full_match(mdr_percentage, '-?[0-9]{1,9}(\.[0-9]{1,3})?')
