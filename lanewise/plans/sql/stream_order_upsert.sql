SELECT * EXCLUDE (reason), min(run_date) OVER (PARTITION BY order_id) AS first_run_date
FROM judged_orders
WHERE reason IS NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY order_id)
