WITH parts AS (
    SELECT *, sum(shipped_qty) OVER (PARTITION BY order_id, line_number ORDER BY delivered_at NULLS LAST) AS so_far
    FROM latest_legs LEFT JOIN arrivals USING (shipment_id)
)
SELECT
    order_id,
    line_number,
    count(*) AS shipments,
    min(delivered_at) AS first_delivery_at,
    min(delivered_at) FILTER (so_far >= ordered_qty) AS completed_at,
    is_otif,
    coalesce(completed_at::DATE <= promised_delivery_date, false)::INT AS is_complete_on_time
FROM line_status JOIN parts USING (order_id, line_number)
GROUP BY order_id, line_number, is_otif, promised_delivery_date
HAVING count(*) > 1
