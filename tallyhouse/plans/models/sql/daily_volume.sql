-- uses: clean_transactions
SELECT sales_date, count(row_pos) AS actual_transactions
FROM (SELECT DATE '2025-03-07' + unnest(range(28))::INTEGER AS sales_date)
LEFT JOIN clean_transactions ON transaction_time::DATE = sales_date
GROUP BY ALL
