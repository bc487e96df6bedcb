-- uses: clean_memberships
WITH terms AS (SELECT *, expiry_date > TIMESTAMP '2025-04-04' AS active FROM clean_memberships),
faults AS (
    SELECT *, 'repeated_key' AS fault FROM terms
    QUALIFY count(*) OVER (PARTITION BY membership_id) > 1
    UNION ALL
    SELECT *, 'backwards' FROM terms WHERE expiry_date < purchase_date
    UNION ALL
    SELECT *, 'several_active' FROM terms WHERE active
    QUALIFY count(*) OVER (PARTITION BY user_id) > 1
    UNION ALL
    SELECT *, 'overlap' FROM terms AS own
    WHERE EXISTS (
        SELECT 1 FROM terms AS other
        WHERE other.user_id = own.user_id AND other.row_pos <> own.row_pos
            AND greatest(own.purchase_date, other.purchase_date)
                < least(own.expiry_date, other.expiry_date)
    )
)
SELECT row_pos, membership_id, user_id, fault FROM faults
