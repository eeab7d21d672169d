SELECT 'dim_date' AS table_name, count(*) AS row_count FROM calendar
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_warehouse', count(*) FROM dim_warehouse
UNION ALL SELECT 'dim_carrier', count(*) FROM dim_carrier
UNION ALL SELECT 'dim_service_level', count(*) FROM dim_service_level
UNION ALL SELECT 'dim_lane', count(*) FROM dim_lane
UNION ALL SELECT 'fact_' || feed, 0 FROM feeds
UNION ALL SELECT unnest(['etl_run_audit', 'etl_table_audit']), 0
