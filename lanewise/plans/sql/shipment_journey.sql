SELECT
    shipment_id,
    count(event_time) AS event_count,
    min(event_time) FILTER (event_type = 'PICKED_UP') AS picked_up_at,
    min(event_time) FILTER (event_type = 'IN_TRANSIT') AS in_transit_at,
    min(event_time) FILTER (event_type = 'AT_HUB') AS at_hub_at,
    min(event_time) FILTER (event_type = 'OUT_FOR_DELIVERY') AS out_for_delivery_at,
    min(event_time) FILTER (event_type = 'DELIVERED') AS delivered_at,
    last(event_type ORDER BY event_time, event_type) AS last_event_type,
    max(nullif(gap, 0)) // 1_000_000 AS longest_gap_seconds
FROM latest_shipments
LEFT JOIN (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER journey) AS gap
    FROM first_events
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY event_time)
) USING (shipment_id)
GROUP BY shipment_id
