SELECT l.*, d.lane_id IS NULL AS is_new
FROM latest_lanes l LEFT JOIN dim_lane d USING (origin_country, origin_city, dest_country, dest_city)
UNION ALL BY NAME
SELECT * EXCLUDE (lane_id), false AS is_new
FROM dim_lane ANTI JOIN latest_lanes USING (origin_country, origin_city, dest_country, dest_city)
