-- uses: clean_activity
SELECT
    user_id,
    min(activity_date) AS session_start,
    max(activity_date) AS session_end,
    count(*) AS event_count,
    first(activity_type ORDER BY activity_date, row_pos) AS first_activity,
    last(activity_type ORDER BY activity_date, row_pos) AS last_activity,
    bool_or(activity_type = 'purchase') AS purchased
FROM (
    SELECT
        *,
        sum(if(pause > INTERVAL 1800 SECOND, 1, 0))
            OVER (PARTITION BY user_id ORDER BY activity_date, row_pos) AS session_no
    FROM (
        SELECT
            *,
            activity_date - lag(activity_date)
                OVER (PARTITION BY user_id ORDER BY activity_date, row_pos) AS pause
        FROM clean_activity
    )
)
GROUP BY user_id, session_no
