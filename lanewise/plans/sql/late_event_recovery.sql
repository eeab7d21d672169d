SELECT
    shipment_id, event_type, event_time, run_date, (run_date - event_time::DATE)::INT AS days_behind,
    ingested_at, event_city, event_country
FROM judged_events
SEMI JOIN known_shipments USING (shipment_id)
ANTI JOIN (FROM judged_events WHERE reason IS NULL) USING (shipment_id, event_type, event_time)
WHERE days_behind BETWEEN 0 AND 13 AND year(event_time) BETWEEN 2024 AND 2026
QUALIFY run_date = min(run_date) OVER (PARTITION BY shipment_id, event_type, event_time)
