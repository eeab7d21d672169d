SELECT shipment_id, order_id, line_number, arg_max(shipped_qty, run_date) AS shipped_qty
FROM judged_legs
WHERE reason IS NULL
GROUP BY ALL
