SELECT
    shipment_id, event_type, event_time, ingested_at, event_city, event_country,
    strftime(event_time, '%Y%m%d')::INT AS event_date_id
FROM judged_events
WHERE reason IS NULL
QUALIFY run_date = min(run_date) OVER (PARTITION BY shipment_id, event_type, event_time)
