SELECT
    order_id, customer_code, service_level_id, order_created_at, order_status,
    strftime(order_created_at, '%Y%m%d')::INT AS created_date_id
FROM judged_orders JOIN dim_service_level USING (service_level_code)
WHERE reason IS NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY order_id)
