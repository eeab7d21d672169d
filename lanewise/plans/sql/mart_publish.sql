WITH shipped AS (FROM due_mart WHERE carrier_code IS NOT NULL)
SELECT 'order_delivery' AS mart_name, count(*) AS row_count FROM mart
UNION ALL SELECT 'daily_metrics', count(DISTINCT promised_delivery_date) FROM due_mart
UNION ALL SELECT 'service_level_metrics', count(DISTINCT (promised_delivery_date, service_level_code)) FROM due_mart
UNION ALL SELECT 'carrier_metrics', count(DISTINCT (promised_delivery_date, carrier_code)) FROM shipped
UNION ALL SELECT 'warehouse_metrics', count(DISTINCT (promised_delivery_date, warehouse_code)) FROM shipped
UNION ALL
SELECT 'lane_metrics', count(DISTINCT (promised_delivery_date, origin_country, origin_city, dest_country, dest_city))
FROM shipped
UNION ALL
SELECT 'customer_metrics', count(DISTINCT (promised_delivery_date, customer_segment, customer_country, customer_region))
FROM due_mart
UNION ALL
SELECT 'tracking_events', count(*)
FROM first_events SEMI JOIN stg_shipments USING (shipment_id) WHERE year(event_time) BETWEEN 2024 AND 2026
UNION ALL SELECT 'data_quality', 6
