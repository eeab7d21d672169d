-- This runs over the rows that the load accepts.
WITH members AS (
    SELECT unnest(['carrier', 'warehouse', 'lane', 'service_level', 'customer']) AS report,
        unnest([carrier_code, warehouse_code, lane_name, service_level_code, customer_segment]) AS member,
        promised_delivery_date, is_otif
    FROM due_mart
)
SELECT report, member, count(DISTINCT promised_delivery_date) AS promised_dates, count(*) AS total_order_lines,
    sum(is_otif)::BIGINT AS otif_lines
FROM members
WHERE member IS NOT NULL OR report = 'customer'
GROUP BY ALL
