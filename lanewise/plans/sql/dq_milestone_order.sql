WITH stages AS (
    SELECT *, list_position(
        ['CREATED', 'SHIPPED', 'PICKED_UP', 'IN_TRANSIT', 'AT_HUB', 'OUT_FOR_DELIVERY', 'DELIVERED'], stage
    ) AS step
    FROM (
        SELECT shipment_id, 'CREATED' AS stage, shipment_created_at AS stage_time FROM latest_shipments
        UNION ALL
        SELECT shipment_id, 'SHIPPED', actual_ship_at FROM latest_shipments
        UNION ALL
        SELECT shipment_id, event_type, min(event_time)
        FROM stg_tracking_events SEMI JOIN stg_shipments USING (shipment_id)
        WHERE event_type NOT IN ('CREATED', 'SHIPPED')
        GROUP BY ALL
    )
)
SELECT
    shipment_id, stage, stage_time,
    lag(stage) OVER journey AS previous_stage,
    lag(stage_time) OVER journey AS previous_time
FROM stages
WHERE step > 0 AND stage_time IS NOT NULL
WINDOW journey AS (PARTITION BY shipment_id ORDER BY step)
QUALIFY stage_time < previous_time
