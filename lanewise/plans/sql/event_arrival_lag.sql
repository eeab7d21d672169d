WITH lags AS (
    SELECT carrier_code, (e.run_date - event_time::DATE)::INT AS lag_days, count(*) AS event_count
    FROM first_events e LEFT JOIN latest_shipments USING (shipment_id)
    GROUP BY ALL
)
SELECT
    l.*,
    round(10000 * sum(if(o.lag_days BETWEEN 0 AND l.lag_days, o.event_count, 0)) / sum(o.event_count)) / 10000
        AS covered_share
FROM lags l JOIN lags o ON o.carrier_code IS NOT DISTINCT FROM l.carrier_code
GROUP BY ALL
