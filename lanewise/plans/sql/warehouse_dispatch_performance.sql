SELECT
    warehouse_code,
    date_trunc('week', promised_ship_date)::DATE AS week_start,
    count(*) AS shipment_lines,
    count(*) FILTER (delay <= 0) AS on_time_lines,
    count(*) FILTER (delay > 0) AS late_lines,
    count(*) - count(delay) AS waiting_lines,
    round(10000 * on_time_lines / shipment_lines) / 10000 AS on_time_rate,
    round(100 * sum(delay) FILTER (delay > 0) / late_lines) / 100 AS avg_days_late
FROM (SELECT *, actual_ship_at::DATE - promised_ship_date AS delay FROM shipped_legs)
WHERE promised_ship_date IN (FROM calendar)
GROUP BY warehouse_code, week_start
