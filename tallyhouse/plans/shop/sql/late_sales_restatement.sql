-- uses: clean_transactions
SELECT
    sales_date,
    count(*) AS final_transactions,
    count(*) FILTER (late) AS late_transactions,
    sum(if(late, 0, amount))::DECIMAL(18, 3) AS first_amount,
    sum(if(late, amount, 0))::DECIMAL(18, 3) AS late_amount,
    sum(amount)::DECIMAL(18, 3) AS final_amount,
    max(if(late, arrived_at::DATE - sales_date, 0)) AS max_days_late
FROM (
    SELECT *, transaction_time::DATE AS sales_date, arrived_at >= sales_date + 1 AS late
    FROM clean_transactions
)
GROUP BY ALL
