-- uses: clean_transactions, clean_memberships, clean_rates
SELECT
    run_time,
    membership_type,
    count(*) AS total_transactions,
    sum(amount)::DECIMAL(18, 3) AS total_amount,
    round(sum(amount) * (SELECT arg_min(rate, row_pos) FROM clean_rates) * 0.01, 3)::DECIMAL(18, 3)
        AS mdr_revenue
FROM (
    SELECT
        membership_type,
        amount,
        greatest(sale.arrived_at, term.arrived_at) AS matched_at,
        unnest(['2025-04-02', '2025-04-03', '2025-04-04'])::TIMESTAMP AS run_time
    FROM clean_transactions AS sale
    JOIN clean_memberships AS term USING (user_id)
    JOIN clean_rates USING (membership_type)
)
WHERE matched_at < run_time OR run_time = '2025-04-04'
GROUP BY 1, 2
