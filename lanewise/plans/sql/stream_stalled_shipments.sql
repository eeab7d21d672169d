WITH moments AS (
    SELECT DISTINCT
        shipment_id,
        event_time,
        min(event_time) FILTER (event_type = 'DELIVERED') OVER (PARTITION BY shipment_id) AS delivered_at
    FROM timely_events
), gaps AS (
    SELECT *, lead(event_time) OVER (PARTITION BY shipment_id ORDER BY event_time) AS resumed_at FROM moments
)
SELECT shipment_id, event_time AS silent_since, resumed_at
FROM gaps
WHERE (delivered_at IS NULL OR event_time < delivered_at)
    AND coalesce(resumed_at, (SELECT max(run_date) + 1 FROM stg_tracking_events)) > event_time + INTERVAL 48 HOUR
