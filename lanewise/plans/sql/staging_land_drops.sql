WITH distinct_rows AS (
    SELECT 'stg_orders' AS table_name, run_date, copies,
        greatest(len(customer_code), len(service_level_code)) > 20 OR len(order_status) > 30 AS too_long
    FROM (SELECT *, count(*) AS copies FROM stg_orders GROUP BY ALL)
    UNION ALL
    SELECT 'stg_order_lines', run_date, copies, greatest(len(sku), len(line_status)) > 30
    FROM (SELECT *, count(*) AS copies FROM stg_order_lines GROUP BY ALL)
    UNION ALL
    SELECT 'stg_promises', run_date, copies, false FROM (SELECT *, count(*) AS copies FROM stg_promises GROUP BY ALL)
    UNION ALL
    SELECT 'stg_shipments', run_date, copies,
        greatest(len(carrier_code), len(warehouse_code)) > 20
        OR greatest(len(origin_country), len(origin_region), len(dest_country), len(dest_region)) > 60
        OR greatest(len(origin_city), len(dest_city)) > 80
    FROM (SELECT *, count(*) AS copies FROM stg_shipments GROUP BY ALL)
    UNION ALL
    SELECT 'stg_shipment_lines', run_date, copies, false
    FROM (SELECT *, count(*) AS copies FROM stg_shipment_lines GROUP BY ALL)
    UNION ALL
    SELECT 'stg_tracking_events', run_date, copies,
        (len(event_type) > 40 OR len(event_country) > 60 OR len(event_city) > 80) IS TRUE
    FROM (SELECT *, count(*) AS copies FROM stg_tracking_events GROUP BY ALL)
)
SELECT
    table_name,
    run_date,
    sum(copies)::BIGINT AS received_rows,
    sum(copies - 1)::BIGINT AS copy_rows,
    count(*) FILTER (too_long) AS rejected_rows,
    count(*) FILTER (NOT too_long) AS staged_rows
FROM distinct_rows
GROUP BY ALL
