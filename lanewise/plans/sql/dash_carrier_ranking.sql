SELECT
    carrier_name,
    count(*) AS total_order_lines,
    sum(is_otif)::BIGINT AS otif_lines,
    round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate,
    rank() OVER (ORDER BY otif_rate DESC)::INT AS otif_rank,
    CASE WHEN otif_rate >= 0.90 THEN 'Green' WHEN otif_rate >= 0.85 THEN 'Orange' ELSE 'Red' END AS band
FROM mart
WHERE carrier_code IS NOT NULL
GROUP BY carrier_name
