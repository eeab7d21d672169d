SELECT 'stg_' || feed AS table_name, run_date, order_id, line_number, shipment_id, event_type, event_time, reason
FROM judged_rows
WHERE reason IS NOT NULL
