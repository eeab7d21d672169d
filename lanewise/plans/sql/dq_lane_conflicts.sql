SELECT
    origin_country, origin_city, dest_country, dest_city,
    count(*) AS staged_rows,
    count(DISTINCT s.origin_region) + max(s.origin_region IS NULL)::INT AS origin_regions,
    count(DISTINCT s.dest_region) + max(s.dest_region IS NULL)::INT AS dest_regions,
    count(DISTINCT s.distance_km) + max(s.distance_km IS NULL)::INT AS distances,
    min(s.distance_km) AS min_distance_km,
    max(s.distance_km) AS max_distance_km,
    max(kept.distance_km) AS kept_distance_km,
    bool_or(
        kept.origin_region IS NULL AND s.origin_region IS NOT NULL
        OR kept.dest_region IS NULL AND s.dest_region IS NOT NULL
        OR kept.distance_km IS NULL AND s.distance_km IS NOT NULL
    ) AS is_erased
FROM stg_shipments s JOIN latest_lanes kept USING (origin_country, origin_city, dest_country, dest_city)
GROUP BY ALL
HAVING greatest(origin_regions, dest_regions, distances) > 1
