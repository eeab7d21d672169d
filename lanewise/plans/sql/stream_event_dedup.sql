SELECT DISTINCT shipment_id, event_type, event_time FROM timely_events
