SELECT table_name, row_count, coalesce(otif_lines, 0)::BIGINT AS otif_lines
FROM (
    SELECT 'line_status' AS table_name, count(*) AS row_count, sum(is_otif) AS otif_lines FROM line_status
    UNION ALL SELECT 'otif_daily', count(DISTINCT promised_delivery_date), sum(is_otif) FROM due_lines
    UNION ALL SELECT 'carrier_performance', count(DISTINCT carrier_name), sum(is_otif) FROM shipped_legs
    UNION ALL SELECT 'warehouse_performance', count(DISTINCT warehouse_name), sum(is_otif) FROM shipped_legs
    UNION ALL SELECT 'lane_performance', count(DISTINCT (origin_city, dest_city)), sum(is_otif) FROM shipped_legs
)
