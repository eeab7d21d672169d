SELECT
    'carrier' AS dimension,
    carrier_code AS code,
    if(is_staged, carrier_code, carrier_name) AS name,
    carrier_type,
    NULL AS country,
    NULL AS region,
    NULL AS city,
    carrier_id IS NULL AS is_new
FROM dim_carrier FULL JOIN (SELECT DISTINCT carrier_code, true AS is_staged FROM stg_shipments) USING (carrier_code)
UNION ALL
SELECT
    'warehouse', warehouse_code, if(is_staged, warehouse_code, warehouse_name), NULL, country, region, city,
    warehouse_id IS NULL
FROM dim_warehouse
FULL JOIN (SELECT DISTINCT warehouse_code, true AS is_staged FROM stg_shipments) USING (warehouse_code)
