SELECT
    day AS calendar_date,
    count(order_id) AS open_lines,
    coalesce(sum(ordered_qty), 0)::BIGINT AS open_units,
    count(*) FILTER (promised_delivery_date <= day) AS overdue_lines
FROM (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day
    FROM stg_order_lines WHERE run_date IN (FROM calendar)
)
LEFT JOIN (FROM line_status WHERE line_status != 'CANCELLED')
    ON order_line_created_at::DATE <= day AND day < coalesce(actual_delivery_at::DATE, 'infinity')
GROUP BY day
