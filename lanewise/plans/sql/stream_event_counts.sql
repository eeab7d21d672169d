SELECT event_time::DATE AS event_date, event_type, count(DISTINCT (shipment_id, event_time)) AS event_count
FROM timely_events
GROUP BY ALL
