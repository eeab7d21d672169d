WITH routes AS (
    SELECT
        origin_city, dest_city, lane_name,
        count(*) AS total_order_lines,
        sum(is_otif)::BIGINT AS otif_lines,
        round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate
    FROM mart
    WHERE lane_name IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY otif_rate, total_order_lines DESC, origin_city, dest_city)::INT AS position, *
FROM routes
QUALIFY position <= 10
