SELECT DISTINCT
    'DQ_ORD_001' AS rule_id, 'Order line without matching order' AS rule_description, order_id, line_number
FROM stg_order_lines ANTI JOIN stg_orders USING (order_id)
