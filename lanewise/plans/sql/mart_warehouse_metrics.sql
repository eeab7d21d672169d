SELECT
    warehouse_code, promised_delivery_date, warehouse_name, warehouse_country, warehouse_region, warehouse_city,
    year, month, month_name,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_order_lines,
    sum(is_otif)::BIGINT AS otif_lines,
    round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate,
    round(10000 * sum(is_on_time) / count(*)) / 10000 AS on_time_rate,
    round(100 * sum(days_late) / count(days_late)) / 100 AS avg_days_late
FROM due_mart
WHERE warehouse_code IS NOT NULL
GROUP BY ALL
