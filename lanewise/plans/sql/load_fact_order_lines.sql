SELECT
    order_id, line_number, sku, ordered_qty, line_status, order_line_created_at,
    strftime(order_line_created_at, '%Y%m%d')::INT AS created_date_id
FROM judged_lines
WHERE reason IS NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY order_id, line_number)
