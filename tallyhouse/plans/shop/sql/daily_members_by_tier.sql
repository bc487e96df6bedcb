-- uses: clean_memberships
SELECT midnight::DATE AS calendar_date, membership_type, count(DISTINCT user_id) AS members
FROM (
    SELECT
        *,
        unnest(generate_series(
            purchase_date::DATE::TIMESTAMP,
            least(expiry_date, TIMESTAMP '2025-04-04'),
            INTERVAL 1 DAY
        )) AS midnight
    FROM clean_memberships
)
WHERE purchase_date <= midnight AND midnight < expiry_date
GROUP BY ALL
