SELECT
    * EXCLUDE (run_date, reason),
    strftime(promised_ship_date, '%Y%m%d')::INT AS promised_ship_date_id,
    strftime(promised_delivery_date, '%Y%m%d')::INT AS promised_delivery_date_id
FROM judged_promises
WHERE reason IS NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY order_id, line_number)
