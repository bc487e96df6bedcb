-- uses: clean_transactions
SELECT
    user_id,
    row_number() OVER ranking AS spend_rank,
    total_spent,
    (sum(total_spent) OVER ranking)::DECIMAL(18, 3) AS cumulative_spent,
    (sum(total_spent) OVER ranking)::DOUBLE / (sum(total_spent) OVER ())::DOUBLE AS cumulative_share
FROM (
    SELECT user_id, sum(amount)::DECIMAL(18, 3) AS total_spent FROM clean_transactions GROUP BY ALL
)
WHERE total_spent > 0
WINDOW ranking AS (ORDER BY total_spent DESC, user_id)
