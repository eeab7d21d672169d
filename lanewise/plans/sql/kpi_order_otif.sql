SELECT
    order_created_at::DATE AS order_date,
    count(*) AS total_orders,
    count(*) FILTER (all_on_time) AS on_time_orders,
    count(*) FILTER (all_otif) AS otif_orders,
    round(10000 * otif_orders / total_orders) / 10000 AS otif_rate
FROM latest_orders
JOIN (
    SELECT order_id, bool_and(is_on_time = 1) AS all_on_time, bool_and(is_otif = 1) AS all_otif
    FROM line_status GROUP BY ALL
) USING (order_id)
WHERE year(order_created_at) BETWEEN 2024 AND 2026
GROUP BY order_date
