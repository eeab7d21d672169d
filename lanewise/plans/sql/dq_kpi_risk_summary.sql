UNPIVOT (
    SELECT
        count(*) FILTER ((promised_ship_date <= promised_delivery_date) IS NOT TRUE) AS MISSING_PROMISE,
        count(*) - count(actual_delivery_at) AS MISSING_DELIVERY_EVENT,
        count(*) FILTER (ordered_qty < 1) AS INVALID_ORDER_QTY
    FROM line_status
) ON COLUMNS(*) INTO NAME risk_type VALUE affected_rows
