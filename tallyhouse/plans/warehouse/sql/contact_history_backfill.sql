-- uses: contact_snapshots
WITH calendar AS (
    SELECT extract_date::TIMESTAMP AS taken_at, row_number() OVER (ORDER BY extract_date) AS place
    FROM user_extracts
    GROUP BY extract_date
),
runs AS (
    SELECT
        user_id, name, email, phone, min(taken_at) AS effective_start_date, max(place) AS last_place
    FROM (
        SELECT
            *,
            place - row_number() OVER (PARTITION BY user_id, name, email, phone ORDER BY place)
                AS run
        FROM contact_snapshots
        JOIN calendar USING (taken_at)
    )
    GROUP BY user_id, name, email, phone, run
)
SELECT runs.* EXCLUDE (last_place), taken_at AS effective_end_date, taken_at IS NULL AS is_active
FROM runs
LEFT JOIN calendar ON place = last_place + 1
