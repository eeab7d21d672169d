WITH first_promises AS (
    SELECT order_id, line_number, arg_min(promised_delivery_date, run_date) AS first_due FROM stg_promises GROUP BY ALL
), verdicts AS (
    SELECT *, is_in_full * coalesce(actual_delivery_at::DATE <= first_due, false)::INT AS was_otif
    FROM line_status JOIN first_promises USING (order_id, line_number) JOIN latest_orders USING (order_id)
)
SELECT
    service_level_code,
    count(*) AS order_lines,
    count(*) FILTER (first_due != promised_delivery_date) AS moved_lines,
    sum(is_otif)::BIGINT AS active_otif_lines,
    sum(was_otif)::BIGINT AS first_otif_lines,
    count(*) FILTER (is_otif > was_otif) AS rescued_lines,
    round(10000 * active_otif_lines / order_lines) / 10000 AS active_otif_rate,
    round(10000 * first_otif_lines / order_lines) / 10000 AS first_otif_rate
FROM verdicts
GROUP BY service_level_code
