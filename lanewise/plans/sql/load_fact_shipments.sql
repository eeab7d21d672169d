SELECT
    * EXCLUDE (origin_region, dest_region, distance_km, run_date, reason),
    strftime(shipment_created_at, '%Y%m%d')::INT AS created_date_id
FROM judged_shipments
WHERE reason IS NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY shipment_id)
