SELECT
    origin_country, origin_city, dest_country, dest_city, promised_delivery_date, lane_name, l.distance_km, year, month,
    count(*) AS total_order_lines,
    sum(is_otif)::BIGINT AS otif_lines,
    round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate,
    round(100 * sum(days_late) / count(days_late)) / 100 AS avg_days_late,
    round(100 * sum(transit_days) / count(transit_days)) / 100 AS avg_transit_days
FROM due_mart JOIN latest_lanes l USING (origin_country, origin_city, dest_country, dest_city)
GROUP BY ALL
