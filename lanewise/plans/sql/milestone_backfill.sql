WITH planned AS (
    SELECT
        *,
        (shipment_id % 100 + 100) % 100 AS lot,
        unnest(['PICKED_UP', 'IN_TRANSIT', 'AT_HUB', 'OUT_FOR_DELIVERY', 'DELIVERED']) AS event_type,
        unnest([0, 4, 12, 24, 28 + 24 * (lot >= 85)::INT + 24 * (lot >= 95)::INT]) AS hours
    FROM latest_shipments
    WHERE actual_ship_at IS NOT NULL
)
SELECT
    shipment_id,
    event_type,
    actual_ship_at + to_hours(hours) AS event_time,
    event_time + to_minutes(if(hours > 24, 6, 5)) AS ingested_at,
    CASE WHEN hours < 12 THEN origin_city WHEN hours = 12 THEN 'Distribution Hub' ELSE dest_city END AS event_city,
    if(hours < 12, origin_country, dest_country) AS event_country,
    strftime(event_time, '%Y%m%d')::INT AS event_date_id
FROM planned ANTI JOIN (SELECT shipment_id, event_type FROM stg_tracking_events) USING (shipment_id, event_type)
