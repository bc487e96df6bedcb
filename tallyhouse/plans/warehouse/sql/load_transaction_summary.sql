-- uses: summaries_by_run
WITH numbered AS (
    SELECT *, day(run_time) - row_number() OVER (PARTITION BY content ORDER BY run_time) AS streak
    FROM (
        SELECT *, row(*COLUMNS(* EXCLUDE (run_time))) AS content
        FROM summaries_by_run
        WHERE run_time >= '2025-04-02'
    )
),
streaks AS (
    SELECT
        * EXCLUDE (run_time, content),
        min(run_time) AS effective_start_date,
        nullif(max(run_time), TIMESTAMP '2025-04-04') + INTERVAL 1 DAY AS effective_end_date
    FROM numbered
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY effective_start_date, membership_type) AS transaction_summary_sk,
    * EXCLUDE (streak),
    effective_end_date IS NULL AS is_active
FROM streaks
