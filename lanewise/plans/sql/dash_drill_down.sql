SELECT
    order_id, line_number, shipment_id, customer_code, sku, carrier_code, ordered_qty, shipped_qty,
    promised_delivery_date, actual_delivery_at, days_late
FROM mart
WHERE service_level_code = 'STANDARD'
    AND customer_segment = 'Consumer'
    AND promised_delivery_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-21'
    AND is_otif = 0
