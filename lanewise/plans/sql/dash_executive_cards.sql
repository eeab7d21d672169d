SELECT
    round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate,
    count(DISTINCT order_id) AS total_orders,
    round(100 * sum(transit_days) / count(transit_days)) / 100 AS avg_delivery_days,
    count(*) FILTER (days_late > 0) AS late_deliveries,
    otif_rate >= 0.90 AS meets_otif_target,
    late_deliveries < 125 AS meets_late_target
FROM mart
