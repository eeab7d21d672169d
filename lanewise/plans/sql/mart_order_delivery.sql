SELECT
    order_id, line_number, shipment_id, customer_code, sku, service_level_code, carrier_code, warehouse_code,
    ordered_qty, line_status, shipment_created_at, actual_ship_at, shipped_qty, actual_delivery_at,
    actual_delivery_at::DATE AS actual_delivery_date,
    promised_ship_date,
    promised_delivery_date AS promised_date,
    days_late,
    (actual_ship_at::DATE - promised_ship_date)::INT AS ship_days_late,
    transit_days, is_on_time, is_in_full, is_otif,
    CASE
        WHEN actual_delivery_at IS NULL THEN 'Not Delivered'
        WHEN is_on_time = 1 THEN if(is_in_full = 1, 'OTIF', 'On Time - Short Ship')
        ELSE if(is_in_full = 1, 'Late - Full', 'Late - Short Ship')
    END AS delivery_status,
    CASE
        WHEN actual_delivery_at IS NULL THEN 'Pending'
        WHEN days_late < 1 THEN 'On Time'
        WHEN days_late < 2 THEN '1 Day Late'
        WHEN days_late < 4 THEN '2-3 Days Late'
        ELSE '4+ Days Late'
    END AS lateness_bucket
FROM mart
