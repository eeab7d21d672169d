WITH line_rows AS (
    SELECT *, order_id IN (SELECT order_id FROM judged_orders WHERE reason IS NULL) AS has_parents
    FROM judged_lines WHERE reason IS DISTINCT FROM 'outside_calendar'
), lines AS (
    SELECT DISTINCT order_id, line_number, true AS has_line FROM line_rows WHERE has_parents
), candidates AS (
    SELECT 'stg_order_lines' AS table_name, order_id, line_number, NULL::BIGINT AS shipment_id, run_date,
        reason, has_parents
    FROM line_rows
    UNION ALL
    SELECT 'stg_promises', order_id, line_number, NULL, run_date, reason, has_line
    FROM judged_promises LEFT JOIN lines USING (order_id, line_number) WHERE reason IS DISTINCT FROM 'outside_calendar'
    UNION ALL
    SELECT 'stg_shipment_lines', order_id, line_number, shipment_id, run_date, reason,
        has_line AND shipment_since IS NOT NULL
    FROM judged_legs LEFT JOIN lines USING (order_id, line_number) LEFT JOIN known_shipments USING (shipment_id)
)
SELECT table_name, order_id, line_number, shipment_id, run_date, CASE
    WHEN has_parents IS NOT TRUE THEN 'waiting'
    WHEN run_date < max(run_date) OVER (PARTITION BY table_name, order_id, line_number, shipment_id) THEN 'superseded'
    ELSE 'inserted'
END AS outcome
FROM candidates
QUALIFY reason = 'missing_parent'
