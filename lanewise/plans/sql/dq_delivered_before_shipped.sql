SELECT
    'DQ_EVT_001' AS rule_id, 'Delivered event occurs before shipment creation' AS rule_description,
    shipment_id, event_time, shipment_created_at
FROM first_events JOIN latest_shipments USING (shipment_id)
WHERE event_type = 'DELIVERED' AND event_time < shipment_created_at
