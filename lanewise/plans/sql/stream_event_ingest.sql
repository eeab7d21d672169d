SELECT
    run_date,
    event_type,
    count(*) AS landed_rows,
    count(*) - count(event_city) AS rows_without_city,
    min(event_time) AS first_event_time,
    max(event_time) AS last_event_time
FROM stg_tracking_events
GROUP BY ALL
