-- uses: tier_matches
SELECT
    membership_type,
    sum(amount)::DECIMAL(18, 3) AS total_amount,
    round(sum(amount * first_rate * 0.01), 3)::DECIMAL(18, 3) AS first_rate_revenue,
    round(sum(amount * rate * 0.01), 3)::DECIMAL(18, 3) AS own_rate_revenue,
    (own_rate_revenue - first_rate_revenue)::DECIMAL(18, 3) AS revenue_gap
FROM tier_matches
GROUP BY membership_type
