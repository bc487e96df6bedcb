-- uses: clean_memberships
SELECT * FROM (
    SELECT
        user_id,
        max(expiry_date) FILTER (purchase_date < '2025-01-04') AS expiry_date,
        bool_or(purchase_date >= '2025-01-04' AND purchase_date < '2025-04-04') AS renewed
    FROM clean_memberships
    GROUP BY user_id
)
WHERE expiry_date::DATE - DATE '2025-01-04' BETWEEN 0 AND 59
