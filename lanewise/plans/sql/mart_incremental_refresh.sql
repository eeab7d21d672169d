WITH latest AS (
    SELECT max(run_date) FROM (
        SELECT run_date FROM stg_order_lines UNION SELECT run_date FROM stg_promises
        UNION SELECT run_date FROM stg_shipment_lines UNION SELECT run_date FROM stg_tracking_events
    )
), ordered AS (
    SELECT order_id, line_number, arg_max(ordered_qty, run_date) AS qty
    FROM stg_order_lines WHERE run_date < (FROM latest) GROUP BY ALL
), promised AS (
    SELECT order_id, line_number, arg_max(promised_delivery_date, run_date) AS due
    FROM stg_promises WHERE run_date < (FROM latest) GROUP BY ALL
), carried AS (
    SELECT shipment_id, order_id, line_number, arg_max(shipped_qty, run_date) AS units
    FROM stg_shipment_lines WHERE run_date < (FROM latest) GROUP BY ALL
), delivered AS (
    SELECT shipment_id, min(event_time)::DATE AS arrived
    FROM stg_tracking_events WHERE run_date < (FROM latest) AND event_type = 'DELIVERED' GROUP BY ALL
), verdicts AS (
    SELECT due, true AS is_old, min(arrived) <= due AND sum(units) >= qty AS passed
    FROM ordered
    JOIN promised USING (order_id, line_number)
    LEFT JOIN carried USING (order_id, line_number)
    LEFT JOIN delivered USING (shipment_id)
    GROUP BY order_id, line_number, due, qty
    UNION ALL
    SELECT promised_delivery_date, false, is_otif = 1 FROM line_status
)
SELECT
    due AS promised_delivery_date,
    count(*) FILTER (is_old) AS old_order_lines,
    count(*) FILTER (is_old AND passed) AS old_otif_lines,
    count(*) FILTER (NOT is_old) AS new_order_lines,
    count(*) FILTER (NOT is_old AND passed) AS new_otif_lines
FROM verdicts
WHERE due IN (FROM calendar)
GROUP BY due
HAVING old_order_lines != new_order_lines OR old_otif_lines != new_otif_lines
