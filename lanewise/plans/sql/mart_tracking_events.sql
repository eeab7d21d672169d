SELECT
    shipment_id, event_type, event_time, event_city, event_country,
    event_time::DATE AS event_date,
    year(event_time)::INT AS event_year,
    month(event_time)::INT AS event_month,
    isodow(event_time)::INT AS event_day_of_week,
    hour(event_time)::INT AS event_hour,
    shipment_created_at, actual_ship_at, carrier_name, warehouse_name, origin_city, dest_city, lane_name,
    (epoch_us(event_time) - epoch_us(actual_ship_at)) // 3_600_000_000 AS hours_since_ship
FROM first_events JOIN named_shipments USING (shipment_id)
WHERE event_year BETWEEN 2024 AND 2026
