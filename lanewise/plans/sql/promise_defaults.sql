SELECT
    order_id,
    line_number,
    order_line_created_at::DATE + (line_number & 1) AS promised_ship_date,
    promised_ship_date + promised_days AS promised_delivery_date,
    order_line_created_at AS promise_updated_at,
    l.run_date
FROM (FROM latest_lines ANTI JOIN stg_promises USING (order_id, line_number)) l
JOIN latest_orders USING (order_id)
JOIN dim_service_level USING (service_level_code)
