-- uses: clean_memberships
WITH terms AS (SELECT * FROM clean_memberships WHERE expiry_date > purchase_date),
openings AS (
    SELECT DISTINCT user_id, purchase_date AS covered_from
    FROM terms AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM terms AS other
        WHERE other.user_id = own.user_id
            AND other.purchase_date < own.purchase_date AND own.purchase_date <= other.expiry_date
    )
)
SELECT
    terms.user_id,
    covered_from,
    max(expiry_date) AS covered_to,
    date_diff('second', covered_from, covered_to) // 86400 AS covered_days,
    count(DISTINCT membership_id) AS memberships
FROM terms
ASOF JOIN openings ON terms.user_id = openings.user_id AND purchase_date >= covered_from
GROUP BY 1, 2
