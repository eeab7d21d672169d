SELECT
    order_id, line_number, shipment_id,
    order_line_created_at::DATE AS order_date,
    year(order_date)::INT AS order_year,
    month(order_date)::INT AS order_month,
    monthname(order_date) AS order_month_name,
    week(order_date)::INT AS order_week,
    isodow(order_date)::INT AS order_day_of_week,
    isodow(order_date) > 5 AS order_is_weekend,
    day AS promised_delivery_date,
    year(day)::INT AS promise_year,
    month(day)::INT AS promise_month,
    monthname(day) AS promise_month_name,
    customer_code, customer_name, customer_segment, customer_country, customer_region,
    sku, coalesce(product_name, sku) AS product_name, product_category,
    service_level_code, service_level_name, service_level_days,
    carrier_code, carrier_name, carrier_type,
    warehouse_code, warehouse_name, warehouse_country, warehouse_region, warehouse_city,
    origin_country, l.origin_region, origin_city, dest_country, l.dest_region, dest_city, l.distance_km, lane_name
FROM mart
LEFT JOIN dim_product USING (sku)
LEFT JOIN latest_lanes l USING (origin_country, origin_city, dest_country, dest_city)
LEFT JOIN calendar ON day = promised_delivery_date
