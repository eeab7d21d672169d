WITH listed(dimension, code) AS (
    SELECT 'customer', customer_code FROM dim_customer
    UNION SELECT 'product', sku FROM dim_product
    UNION SELECT 'carrier', carrier_code FROM dim_carrier
    UNION SELECT 'warehouse', warehouse_code FROM dim_warehouse
), members(dimension, code) AS (
    FROM listed
    UNION SELECT 'customer', customer_code FROM stg_orders
    UNION SELECT 'product', sku FROM stg_order_lines
    UNION SELECT 'carrier', carrier_code FROM stg_shipments
    UNION SELECT 'warehouse', warehouse_code FROM stg_shipments
), stored(dimension, code) AS (
    SELECT 'customer', arg_max(customer_code, run_date) FROM judged_orders WHERE reason IS NULL GROUP BY order_id
    UNION ALL
    SELECT 'product', arg_max(sku, run_date) FROM judged_lines WHERE reason IS NULL GROUP BY order_id, line_number
    UNION ALL
    SELECT 'carrier', arg_max(carrier_code, run_date) FROM judged_shipments WHERE reason IS NULL GROUP BY shipment_id
    UNION ALL
    SELECT 'warehouse', arg_max(warehouse_code, run_date)
    FROM judged_shipments WHERE reason IS NULL GROUP BY shipment_id
)
SELECT
    dimension,
    code AS merged_code,
    first_value(code) OVER (
        PARTITION BY dimension, translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ORDER BY is_listed NULLS LAST, code
    ) AS surviving_code,
    coalesce(rows, 0) AS moved_rows
FROM members
LEFT JOIN (SELECT *, true AS is_listed FROM listed) USING (dimension, code)
LEFT JOIN (SELECT *, count(*) AS rows FROM stored GROUP BY ALL) USING (dimension, code)
QUALIFY merged_code != surviving_code
