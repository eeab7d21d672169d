SELECT
    'DQ_SHP_001' AS rule_id, 'Shipment line without valid shipment or order line' AS rule_description,
    shipment_id, order_id, line_number,
    carrier_code IS NULL AS missing_shipment,
    sku IS NULL AS missing_order_line
FROM latest_legs LEFT JOIN latest_shipments USING (shipment_id) LEFT JOIN latest_lines USING (order_id, line_number)
WHERE missing_shipment OR missing_order_line
