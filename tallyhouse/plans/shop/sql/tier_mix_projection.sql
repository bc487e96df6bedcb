-- uses: clean_memberships
WITH RECURSIVE tiers AS (SELECT unnest(['Premium', 'Basic', 'none']) AS tier),
observations AS (
    SELECT
        user_id,
        seen_at,
        CASE
            WHEN bool_or(seen_at < expiry_date AND membership_type = 'Premium') THEN 'Premium'
            WHEN bool_or(seen_at < expiry_date AND membership_type = 'Basic') THEN 'Basic'
            ELSE 'none'
        END AS tier
    FROM (
        SELECT
            *,
            unnest(
                generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH)
            ) AS seen_at
        FROM clean_memberships
    )
    WHERE purchase_date <= seen_at
    GROUP BY user_id, seen_at
),
moves AS (
    SELECT tier, lead(tier) OVER (PARTITION BY user_id ORDER BY seen_at) AS moved_to
    FROM observations
),
chances AS (
    SELECT
        tier,
        next_tier,
        coalesce(avg((moved_to = next_tier)::DOUBLE), (tier = next_tier)::DOUBLE) AS chance
    FROM (SELECT tier, unnest(['Premium', 'Basic', 'none']) AS next_tier FROM tiers)
    LEFT JOIN moves USING (tier)
    GROUP BY tier, next_tier
),
projection AS (
    SELECT 0 AS months_ahead, tier, sum(if(seen_at = '2025-04-01', 1, 0))::DOUBLE AS expected_users
    FROM tiers LEFT JOIN observations USING (tier)
    GROUP BY tier
    UNION ALL
    SELECT months_ahead + 1, next_tier, sum(expected_users * chance)
    FROM projection JOIN chances USING (tier)
    WHERE months_ahead < 12
    GROUP BY 1, 2
)
SELECT * FROM projection
