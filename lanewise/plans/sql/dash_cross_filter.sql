SELECT
    grouping(carrier_code, warehouse_code, service_level_code, customer_segment)::INT AS open_filters,
    carrier_code, warehouse_code, service_level_code, customer_segment,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_order_lines,
    sum(is_otif)::BIGINT AS otif_lines,
    round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate
FROM mart
GROUP BY CUBE (carrier_code, warehouse_code, service_level_code, customer_segment)
HAVING count(*) > 0
