-- uses: clean_activity
WITH RECURSIVE steps AS (
    SELECT
        user_id,
        activity_date::DATE AS calendar_date,
        list_position(['view_item', 'add_to_cart', 'checkout', 'purchase'], activity_type) AS step,
        activity_date
    FROM clean_activity
),
reached AS (
    SELECT user_id, calendar_date, step, min(activity_date) AS reached_at
    FROM steps WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT user_id, calendar_date, steps.step, min(activity_date)
    FROM reached JOIN steps USING (user_id, calendar_date)
    WHERE steps.step = reached.step + 1 AND activity_date >= reached_at
    GROUP BY ALL
)
SELECT
    calendar_date,
    count(*) FILTER (step = 1) AS viewed,
    count(*) FILTER (step = 2) AS added_to_cart,
    count(*) FILTER (step = 3) AS checked_out,
    count(*) FILTER (step = 4) AS purchased
FROM reached
GROUP BY ALL
