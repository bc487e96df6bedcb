-- uses: clean_memberships
SELECT
    date_trunc('month', purchase_date)::DATE AS month_start,
    from_type,
    membership_type AS to_type,
    count(*) AS moves,
    count(*) FILTER (purchase_date > lapsed_at) AS after_lapse,
    count(DISTINCT user_id) AS members
FROM (
    SELECT
        *, lag(membership_type) OVER bought AS from_type, lag(expiry_date) OVER bought AS lapsed_at
    FROM (
        SELECT * FROM clean_memberships
        QUALIFY row_pos = max(row_pos) OVER (PARTITION BY membership_id)
    )
    WINDOW bought AS (PARTITION BY user_id ORDER BY purchase_date, row_pos)
)
WHERE from_type IS NOT NULL
GROUP BY ALL
