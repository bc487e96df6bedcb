-- uses: accounts, user_figures
SELECT
    user_id,
    email,
    last_membership,
    last_membership_expiry_date,
    spent AS total_spent,
    DATE '2025-04-04' - last_activity_date::DATE AS idle_days,
    spent * count(*) OVER () > sum(spent) OVER () AS above_average
FROM (
    SELECT *, coalesce(total_spent, 0) AS spent FROM accounts LEFT JOIN user_figures USING (user_id)
)
QUALIFY last_membership_expiry_date::DATE BETWEEN DATE '2025-04-04' AND DATE '2025-05-03'
