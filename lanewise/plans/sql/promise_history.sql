WITH changes AS (
    FROM (SELECT DISTINCT *, [promised_ship_date, promised_delivery_date] AS dates FROM stg_promises)
    QUALIFY dates IS DISTINCT FROM lag(dates) OVER (PARTITION BY order_id, line_number ORDER BY run_date)
)
SELECT
    order_id,
    line_number,
    row_number() OVER line::INT AS version,
    promised_ship_date,
    promised_delivery_date,
    run_date AS valid_from,
    lead(run_date) OVER line AS valid_to,
    lead(run_date) OVER line IS NULL AS is_current
FROM changes
WINDOW line AS (PARTITION BY order_id, line_number ORDER BY run_date)
