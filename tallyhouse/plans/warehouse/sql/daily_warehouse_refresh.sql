-- uses: warehouse_versions
WITH per_key AS (
    SELECT
        report_date,
        runs.table_name,
        count(opened_at) AS stored,
        count(*) FILTER (opened_at = report_date) AS opened,
        count(*) FILTER (closed_at = report_date) AS closed,
        sum(amount) FILTER (closed_at IS NULL OR closed_at > report_date) AS reported
    FROM (
        SELECT table_name, unnest(['2025-04-02', '2025-04-03', '2025-04-04'])::DATE AS report_date
        FROM (VALUES ('user_profiling'), ('transaction_summary')) AS marts (table_name)
    ) AS runs
    LEFT JOIN warehouse_versions AS stored_versions
        ON stored_versions.table_name = runs.table_name AND opened_at <= report_date
    GROUP BY report_date, runs.table_name, natural_key
)
SELECT
    report_date,
    table_name,
    count(*) FILTER (opened > closed) AS inserted,
    count(*) FILTER (opened + closed = 2) AS updated,
    count(*) FILTER (opened < closed) AS deleted,
    count(reported) FILTER (opened = 0) AS unchanged,
    sum(stored)::BIGINT AS history_rows,
    count(reported) AS report_rows,
    coalesce(sum(reported), 0)::DECIMAL(18, 3) AS report_amount
FROM per_key
GROUP BY ALL
