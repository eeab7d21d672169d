SELECT
    carrier_code, promised_delivery_date, carrier_name, carrier_type, year, month, month_name, week_of_year,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_order_lines,
    sum(shipped_qty)::BIGINT AS total_units_shipped,
    sum(is_otif)::BIGINT AS otif_lines,
    round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate,
    round(10000 * sum(is_on_time) / count(*)) / 10000 AS on_time_rate,
    round(100 * sum(days_late) / count(days_late)) / 100 AS avg_days_late,
    round(100 * sum(transit_days) / count(transit_days)) / 100 AS avg_transit_days
FROM due_mart
WHERE carrier_code IS NOT NULL
GROUP BY ALL
