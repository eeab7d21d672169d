SELECT
    promised_delivery_date,
    count(*) AS order_lines,
    sum(is_otif)::BIGINT AS otif_lines,
    round(10000 * otif_lines / order_lines) / 10000 AS otif_rate
FROM due_lines
GROUP BY promised_delivery_date
