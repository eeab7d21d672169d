SELECT 'table' AS report, table_name AS name, total_rows AS row_count FROM fact_sizes
UNION ALL
SELECT 'event_type', event_type, count(DISTINCT (shipment_id, event_time))
FROM judged_events WHERE reason IS NULL GROUP BY event_type
