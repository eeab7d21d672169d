SELECT
    promised_delivery_date AS calendar_date, year, month, month_name, week_of_year,
    isodow(promised_delivery_date)::INT AS day_of_week,
    isodow(promised_delivery_date) > 5 AS is_weekend,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_order_lines,
    sum(ordered_qty)::BIGINT AS total_units_ordered,
    sum(shipped_qty)::BIGINT AS total_units_shipped,
    sum(is_otif)::BIGINT AS otif_lines,
    sum(is_on_time)::BIGINT AS on_time_lines,
    sum(is_in_full)::BIGINT AS in_full_lines,
    round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate,
    round(10000 * sum(is_on_time) / count(*)) / 10000 AS on_time_rate,
    round(10000 * sum(is_in_full) / count(*)) / 10000 AS in_full_rate,
    round(100 * sum(days_late) / count(days_late)) / 100 AS avg_days_late,
    max(days_late) AS max_days_late,
    round(100 * sum(transit_days) / count(transit_days)) / 100 AS avg_transit_days
FROM due_mart
GROUP BY ALL
