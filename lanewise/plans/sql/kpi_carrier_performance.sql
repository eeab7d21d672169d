SELECT
    carrier_name,
    count(DISTINCT (order_id, line_number)) AS order_lines,
    sum(is_otif)::BIGINT AS otif_lines,
    round(10000 * otif_lines / order_lines) / 10000 AS otif_rate
FROM shipped_legs
GROUP BY carrier_name
