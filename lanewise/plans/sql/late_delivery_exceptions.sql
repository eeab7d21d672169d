SELECT
    order_id,
    line_number,
    if(actual_delivery_at IS NULL, 'overdue', 'late') AS exception_type,
    promised_delivery_date,
    (judged_on - promised_delivery_date)::INT AS days_late,
    event_type AS last_event_type,
    event_time AS last_event_time
FROM (
    SELECT *, coalesce(actual_delivery_at::DATE, (SELECT max(run_date) FROM stg_tracking_events)) AS judged_on
    FROM line_status
)
LEFT JOIN latest_legs USING (order_id, line_number)
LEFT JOIN first_events USING (shipment_id)
WHERE line_status != 'CANCELLED' AND judged_on > promised_delivery_date
QUALIFY 1 = row_number() OVER (PARTITION BY order_id, line_number ORDER BY event_time DESC NULLS LAST, event_type DESC)
