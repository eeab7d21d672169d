SELECT
    customer_country,
    customer_region,
    count(DISTINCT customer_code) AS unique_customers,
    count(*) AS total_order_lines,
    sum(is_otif)::BIGINT AS otif_lines,
    round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate,
    CASE WHEN otif_rate >= 0.90 THEN 'Green' WHEN otif_rate >= 0.85 THEN 'Orange' ELSE 'Red' END AS band
FROM mart
GROUP BY customer_country, customer_region
