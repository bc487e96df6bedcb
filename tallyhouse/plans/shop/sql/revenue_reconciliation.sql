-- uses: tier_matches
SELECT
    category,
    count(DISTINCT user_id) AS payers,
    count(*) AS real_transactions,
    sum(amount)::DECIMAL(18, 3) AS real_amount,
    coalesce(sum(weight), 0)::BIGINT AS counted_transactions,
    coalesce(sum(amount * weight), 0)::DECIMAL(18, 3) AS counted_amount
FROM (
    SELECT
        *,
        CASE
            WHEN weight > 1 THEN 'several'
            WHEN weight = 1 THEN 'once'
            WHEN user_id IN (SELECT user_id FROM clean_memberships) THEN 'no_rate'
            ELSE 'no_membership'
        END AS category
    FROM clean_transactions
    LEFT JOIN (SELECT row_pos, count(*) AS weight FROM tier_matches GROUP BY ALL) USING (row_pos)
)
GROUP BY ALL
