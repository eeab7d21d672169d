SELECT
    order_id,
    line_number,
    active.promise_updated_at AS active_updated_at,
    newest.promise_updated_at AS newest_updated_at,
    active.promised_delivery_date AS active_delivery_date,
    newest.promised_delivery_date AS newest_delivery_date,
    (newest_delivery_date - active_delivery_date)::INT AS shift_days
FROM latest_promises active
JOIN (
    FROM stg_promises
    QUALIFY row_number() OVER (PARTITION BY order_id, line_number ORDER BY promise_updated_at DESC, run_date DESC) = 1
) newest USING (order_id, line_number)
WHERE active_updated_at < newest_updated_at
