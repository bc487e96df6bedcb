-- uses: clean_memberships
SELECT
    user_id,
    sum(if(membership_type = 'Basic', term, 0))::BIGINT AS "Basic",
    sum(if(membership_type = 'Premium', term, 0))::BIGINT AS "Premium",
    sum(if(membership_type = 'Trial', term, 0))::BIGINT AS "Trial",
    sum(if(membership_type = 'Partner', term, 0))::BIGINT AS "Partner"
FROM (
    SELECT *, floor(date_diff('second', purchase_date, expiry_date) / 86400) AS term
    FROM clean_memberships
)
GROUP BY user_id
