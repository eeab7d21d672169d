WITH used AS (
    SELECT 'customer_code' AS column_name, customer_code AS code, run_date FROM stg_orders
    UNION ALL SELECT 'service_level_code', service_level_code, run_date FROM stg_orders
    UNION ALL SELECT 'sku', sku, run_date FROM stg_order_lines
    UNION ALL SELECT 'carrier_code', carrier_code, run_date FROM stg_shipments
    UNION ALL SELECT 'warehouse_code', warehouse_code, run_date FROM stg_shipments
), listed AS (
    SELECT 'customer_code' AS column_name, customer_code AS code FROM dim_customer
    UNION ALL SELECT 'service_level_code', service_level_code FROM dim_service_level
    UNION ALL SELECT 'sku', sku FROM dim_product
    UNION ALL SELECT 'carrier_code', carrier_code FROM dim_carrier
    UNION ALL SELECT 'warehouse_code', warehouse_code FROM dim_warehouse
)
SELECT u.column_name, u.code AS staged_code, min(l.code) AS likely_code, staged_rows, first_run_date
FROM (
    SELECT column_name, code, count(*) AS staged_rows, min(run_date) AS first_run_date
    FROM used ANTI JOIN listed USING (column_name, code) GROUP BY ALL
) u
LEFT JOIN listed l
    ON l.column_name = u.column_name
    AND translate(trim(l.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        = translate(trim(u.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL
