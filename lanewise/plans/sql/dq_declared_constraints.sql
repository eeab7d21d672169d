UNPIVOT (
    SELECT
        'stg_orders' AS table_name,
        count(*) - count(DISTINCT (order_id, run_date)) AS primary_key,
        count(*) FILTER (service_level_code NOT IN (SELECT service_level_code FROM dim_service_level)) AS foreign_key,
        count(*) FILTER (year(order_created_at) NOT BETWEEN 2024 AND 2026) AS calendar,
        count(*) FILTER (order_status NOT IN ('CREATED', 'CANCELLED', 'CLOSED')) AS value_list
    FROM stg_orders
    UNION ALL
    SELECT
        'stg_order_lines',
        count(*) - count(DISTINCT (order_id, line_number, run_date)),
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM stg_orders)),
        count(*) FILTER (year(order_line_created_at) NOT BETWEEN 2024 AND 2026),
        count(*) FILTER (line_status NOT IN ('OPEN', 'CANCELLED', 'CLOSED'))
    FROM stg_order_lines
    UNION ALL
    SELECT
        'stg_promises',
        count(*) - count(DISTINCT (order_id, line_number, r.run_date)),
        count(*) - count(sku),
        count(*) FILTER (promised_ship_date NOT IN (FROM calendar) OR promised_delivery_date NOT IN (FROM calendar)),
        0
    FROM stg_promises r LEFT JOIN latest_lines USING (order_id, line_number)
    UNION ALL
    SELECT
        'stg_shipments',
        count(*) - count(DISTINCT (shipment_id, run_date)),
        0,
        count(*) FILTER (year(shipment_created_at) NOT BETWEEN 2024 AND 2026),
        0
    FROM stg_shipments
    UNION ALL
    SELECT
        'stg_shipment_lines',
        count(*) - count(DISTINCT (shipment_id, order_id, line_number, r.run_date)),
        count(*) FILTER (sku IS NULL OR carrier_code IS NULL),
        0,
        0
    FROM stg_shipment_lines r
    LEFT JOIN latest_lines USING (order_id, line_number)
    LEFT JOIN latest_shipments USING (shipment_id)
    UNION ALL
    SELECT
        'stg_tracking_events',
        count(*) - count(DISTINCT (shipment_id, event_type, event_time, run_date)),
        count(*) FILTER (shipment_id NOT IN (SELECT shipment_id FROM stg_shipments)),
        count(*) FILTER (year(event_time) NOT BETWEEN 2024 AND 2026),
        0
    FROM stg_tracking_events
) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE violations
