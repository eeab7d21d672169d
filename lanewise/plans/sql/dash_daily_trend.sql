SELECT
    *,
    (
        SELECT round(10000 * sum(is_otif) / count(*)) / 10000
        FROM due_mart w WHERE d.promised_delivery_date - w.promised_delivery_date BETWEEN 0 AND 6
    ) AS otif_rate_7d,
    round(otif_rate - 0.90, 4) AS gap_to_target,
    CASE WHEN otif_rate >= 0.90 THEN 'Green' WHEN otif_rate >= 0.85 THEN 'Orange' ELSE 'Red' END AS band
FROM (
    SELECT
        promised_delivery_date,
        count(*) AS total_order_lines,
        sum(is_otif)::BIGINT AS otif_lines,
        round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate
    FROM due_mart
    GROUP BY ALL
) d
