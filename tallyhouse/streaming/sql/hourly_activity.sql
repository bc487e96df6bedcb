-- uses: clean_activity
SELECT
    date_trunc('hour', activity_date) AS hour_start,
    activity_type,
    count(*) AS event_count,
    count(*) FILTER (arrived_at > activity_date + INTERVAL 3600 SECOND) AS late_events
FROM clean_activity
GROUP BY ALL
