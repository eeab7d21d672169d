SELECT shipment_id, min(event_time) AS delivered_at, min(ingested_at) AS first_reported_at
FROM stg_tracking_events
WHERE event_type = 'DELIVERED'
GROUP BY ALL
