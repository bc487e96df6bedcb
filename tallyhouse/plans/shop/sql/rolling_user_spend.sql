-- uses: clean_transactions
WITH daily AS (
    SELECT user_id, transaction_time::DATE AS sales_date, sum(amount)::DECIMAL(18, 3) AS day_spend
    FROM clean_transactions
    GROUP BY ALL
)
SELECT
    today.user_id,
    today.sales_date,
    today.day_spend,
    sum(if(today.sales_date - past.sales_date < 30, past.day_spend, 0))::DECIMAL(18, 3)
        AS spend_30_days,
    sum(past.day_spend)::DECIMAL(18, 3) AS lifetime_spend
FROM daily AS today
JOIN daily AS past ON past.user_id = today.user_id AND past.sales_date <= today.sales_date
GROUP BY ALL
