SELECT
    customer_segment, customer_country, customer_region, promised_delivery_date, year, month, month_name,
    count(DISTINCT customer_code) AS unique_customers,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_order_lines,
    sum(ordered_qty)::BIGINT AS total_units_ordered,
    sum(is_otif)::BIGINT AS otif_lines,
    round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate,
    round(100 * sum(days_late) / count(days_late)) / 100 AS avg_days_late
FROM due_mart
GROUP BY ALL
