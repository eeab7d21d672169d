WITH ordered AS (
    SELECT order_id, line_number, arg_max(ordered_qty, run_date) AS qty
    FROM judged_lines WHERE reason IS NULL GROUP BY ALL
), promised AS (
    SELECT order_id, line_number, arg_max(promised_delivery_date, run_date) AS due
    FROM judged_promises WHERE reason IS NULL GROUP BY ALL
), carried AS (
    SELECT shipment_id, order_id, line_number, arg_max(shipped_qty, run_date) AS units
    FROM judged_legs WHERE reason IS NULL GROUP BY ALL
), delivered AS (
    SELECT shipment_id, min(event_time)::DATE AS arrived
    FROM judged_events WHERE reason IS NULL AND event_type = 'DELIVERED' GROUP BY ALL
), verdicts AS (
    SELECT due, min(arrived) <= due AND sum(units) >= qty AS passed
    FROM ordered
    JOIN promised USING (order_id, line_number)
    LEFT JOIN carried USING (order_id, line_number)
    LEFT JOIN delivered USING (shipment_id)
    GROUP BY order_id, line_number, due, qty
)
SELECT
    due AS promised_delivery_date,
    count(*) AS order_lines,
    count(*) FILTER (passed) AS otif_lines,
    round(10000 * otif_lines / order_lines) / 10000 AS otif_rate
FROM verdicts
GROUP BY due
