SELECT
    service_level_code,
    service_level_name,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_order_lines,
    sum(is_otif)::BIGINT AS otif_lines,
    round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate,
    count(*) - count(actual_delivery_at) AS undelivered_lines,
    (count(actual_delivery_at) - sum(is_on_time))::BIGINT AS late_lines,
    sum(is_on_time - is_otif)::BIGINT AS short_lines,
    CASE WHEN otif_rate >= 0.90 THEN 'Green' WHEN otif_rate >= 0.85 THEN 'Orange' ELSE 'Red' END AS band
FROM mart
GROUP BY service_level_code, service_level_name
