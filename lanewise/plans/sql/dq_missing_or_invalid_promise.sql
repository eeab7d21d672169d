SELECT
    'DQ_PRM_001' AS rule_id, 'Missing or invalid promise dates' AS rule_description,
    order_id, line_number, promised_ship_date, promised_delivery_date
FROM line_status
WHERE (promised_ship_date <= promised_delivery_date) IS NOT TRUE
