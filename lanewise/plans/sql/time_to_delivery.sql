SELECT
    service_level_code,
    count(*) FILTER (days_late < 0) AS early_lines,
    count(*) FILTER (days_late = 0) AS on_day_lines,
    count(*) FILTER (days_late > 0) AS late_lines,
    round(-100 * sum(days_late) FILTER (days_late < 0) / early_lines) / 100 AS avg_days_early,
    round(100 * sum(days_late) FILTER (days_late > 0) / late_lines) / 100 AS avg_days_late,
    list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS median_wait_hours,
    list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS p95_wait_hours
FROM (
    SELECT *, (epoch_us(actual_delivery_at) - epoch_us(order_created_at)) // 3_600_000_000 AS wait
    FROM due_lines JOIN latest_orders USING (order_id)
    WHERE actual_delivery_at IS NOT NULL
)
GROUP BY service_level_code
