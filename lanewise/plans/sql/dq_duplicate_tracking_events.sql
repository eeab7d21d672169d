SELECT
    'DQ_EVT_002' AS rule_id, 'Duplicate tracking events detected' AS rule_description,
    shipment_id, event_type, event_time, count(*) AS duplicate_count
FROM stg_tracking_events
GROUP BY ALL
HAVING duplicate_count > 1
