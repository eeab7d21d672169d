WITH candidates AS (
    SELECT DISTINCT order_id, line_number, promised_delivery_date AS due FROM stg_promises
), promised AS (
    SELECT order_id, line_number, due
    FROM candidates JOIN stg_promises USING (order_id, line_number)
    WHERE run_date <= due + 1 GROUP BY ALL HAVING arg_max(promised_delivery_date, run_date) = due
), ordered AS (
    SELECT order_id, line_number, due, arg_max(ordered_qty, run_date) AS qty
    FROM promised JOIN stg_order_lines USING (order_id, line_number) WHERE run_date <= due + 1 GROUP BY ALL
), carried AS (
    SELECT shipment_id, order_id, line_number, due, arg_max(shipped_qty, run_date) AS units
    FROM promised JOIN stg_shipment_lines USING (order_id, line_number) WHERE run_date <= due + 1 GROUP BY ALL
), delivered AS (
    SELECT shipment_id, due, min(event_time)::DATE AS arrived
    FROM carried JOIN stg_tracking_events USING (shipment_id)
    WHERE run_date <= due + 1 AND event_type = 'DELIVERED' GROUP BY ALL
), verdicts AS (
    SELECT due, true AS is_first, min(arrived) <= due AND sum(units) >= qty AS passed
    FROM ordered LEFT JOIN carried USING (order_id, line_number, due) LEFT JOIN delivered USING (shipment_id, due)
    GROUP BY order_id, line_number, due, qty
    UNION ALL
    SELECT promised_delivery_date, false, is_otif = 1 FROM line_status
)
SELECT
    due AS promised_delivery_date,
    count(*) FILTER (is_first) AS first_lines,
    count(*) FILTER (is_first AND passed) AS first_otif_lines,
    count(*) FILTER (NOT is_first) AS final_lines,
    count(*) FILTER (NOT is_first AND passed) AS final_otif_lines
FROM verdicts
WHERE due IN (FROM calendar)
GROUP BY due
