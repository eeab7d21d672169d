WITH milestones AS (
    SELECT
        shipment_id,
        event_type,
        list_position(['PICKED_UP', 'IN_TRANSIT', 'AT_HUB', 'OUT_FOR_DELIVERY', 'DELIVERED'], event_type) AS step,
        epoch_us(min(event_time)) AS micros
    FROM stg_tracking_events
    GROUP BY ALL
)
SELECT
    carrier_code,
    earlier.event_type AS from_milestone,
    later.event_type AS to_milestone,
    count(*) AS shipments,
    round(sum((later.micros - earlier.micros) // 1_000_000) / (36 * count(*))) / 100 AS avg_hours,
    round(max((later.micros - earlier.micros) // 1_000_000) / 36) / 100 AS max_hours
FROM latest_shipments JOIN milestones earlier USING (shipment_id) JOIN milestones later USING (shipment_id)
WHERE later.step = earlier.step + 1 AND later.micros >= earlier.micros
GROUP BY ALL
