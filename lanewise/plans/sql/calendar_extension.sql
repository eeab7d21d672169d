WITH calendars(last_year) AS (
    VALUES (2024), (2028)
), order_rows AS (
    SELECT DISTINCT last_year, order_id, run_date,
        year(order_created_at) BETWEEN 2024 AND last_year
        AND service_level_code IN (SELECT service_level_code FROM dim_service_level) AS passes
    FROM stg_orders, calendars
), line_rows AS (
    SELECT DISTINCT last_year, order_id, line_number, run_date,
        year(order_line_created_at) BETWEEN 2024 AND last_year AND EXISTS (
            FROM order_rows o
            WHERE o.passes AND (o.last_year, o.order_id) = (c.last_year, r.order_id) AND o.run_date <= r.run_date
        ) AS passes
    FROM stg_order_lines r, calendars c
), shipment_rows AS (
    SELECT DISTINCT last_year, shipment_id, run_date, year(shipment_created_at) BETWEEN 2024 AND last_year AS passes
    FROM stg_shipments, calendars
), lines AS (
    SELECT last_year, order_id, line_number, min(run_date) AS line_since FROM line_rows WHERE passes GROUP BY ALL
), shipments AS (
    SELECT last_year, shipment_id, min(run_date) AS shipment_since FROM shipment_rows WHERE passes GROUP BY ALL
), all_rows AS (
    SELECT 'fact_orders' AS table_name, * FROM order_rows
    UNION ALL BY NAME
    SELECT 'fact_order_lines' AS table_name, * FROM line_rows
    UNION ALL BY NAME
    SELECT 'fact_shipments' AS table_name, * FROM shipment_rows
    UNION ALL BY NAME
    SELECT DISTINCT 'fact_promises' AS table_name, last_year, order_id, line_number, run_date,
        year(promised_ship_date) BETWEEN 2024 AND last_year AND year(promised_delivery_date) BETWEEN 2024 AND last_year
        AND line_since <= run_date AS passes
    FROM stg_promises CROSS JOIN calendars LEFT JOIN lines USING (last_year, order_id, line_number)
    UNION ALL BY NAME
    SELECT DISTINCT 'fact_shipment_lines' AS table_name, last_year, shipment_id, order_id, line_number, run_date,
        line_since <= run_date AND shipment_since <= run_date AS passes
    FROM stg_shipment_lines CROSS JOIN calendars
    LEFT JOIN lines USING (last_year, order_id, line_number) LEFT JOIN shipments USING (last_year, shipment_id)
    UNION ALL BY NAME
    SELECT DISTINCT 'fact_tracking_events' AS table_name, last_year, shipment_id, event_type, event_time, run_date,
        year(event_time) BETWEEN 2024 AND last_year AND run_date - event_time::DATE BETWEEN 0 AND 2
        AND shipment_since <= run_date AS passes
    FROM stg_tracking_events CROSS JOIN calendars LEFT JOIN shipments USING (last_year, shipment_id)
), records AS (
    SELECT *, (order_id, line_number, shipment_id, event_type, event_time) AS record FROM all_rows
)
SELECT
    table_name,
    count(DISTINCT record) FILTER (last_year = 2024 AND passes) AS rows_before,
    count(DISTINCT record) FILTER (last_year = 2028 AND passes) AS rows_after,
    count(*) FILTER (last_year = 2024 AND passes IS NOT TRUE) AS rejected_before,
    count(*) FILTER (last_year = 2028 AND passes IS NOT TRUE) AS rejected_after
FROM (SELECT 'fact_' || feed AS table_name FROM feeds) LEFT JOIN records USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'dim_date', DATE '2025-01-01' - DATE '2024-01-01', DATE '2029-01-01' - DATE '2024-01-01', 0, 0
