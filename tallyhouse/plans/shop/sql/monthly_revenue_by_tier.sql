-- uses: transaction_tier_at_time
SELECT
    grain,
    if(grain = 'total', 'all', strftime(transaction_time, '%Y-%m')) AS sales_month,
    if(grain = 'tier', coalesce(membership_type, ''), '') AS membership_type,
    count(*) AS total_transactions,
    count(DISTINCT user_id) AS payers,
    sum(amount)::DECIMAL(18, 3) AS total_amount,
    coalesce(sum(mdr_fee), 0)::DECIMAL(18, 3) AS mdr_revenue
FROM (SELECT *, unnest(['tier', 'month', 'total']) AS grain FROM transaction_tier_at_time)
GROUP BY 1, 2, 3
