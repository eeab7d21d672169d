WITH dispatched AS (
    SELECT order_id, line_number, min(actual_ship_at)::DATE AS left_on FROM shipped_legs GROUP BY ALL
), causes AS (
    SELECT
        product_category,
        CASE
            WHEN line_status = 'CANCELLED' THEN 'cancelled'
            WHEN promised_delivery_date IS NULL THEN 'no_promise'
            WHEN total_shipped_qty IS NULL THEN 'not_shipped'
            WHEN actual_delivery_at IS NULL THEN 'not_delivered'
            WHEN is_on_time = 1 THEN 'short'
            WHEN left_on > promised_ship_date THEN 'late_dispatch'
            ELSE 'late_transit'
        END AS cause,
        count(*) AS failed_lines,
        sum(greatest(ordered_qty - coalesce(total_shipped_qty, 0), 0))::BIGINT AS missing_units
    FROM line_status LEFT JOIN dispatched USING (order_id, line_number) LEFT JOIN dim_product USING (sku)
    WHERE is_otif = 0
    GROUP BY ALL
)
SELECT *, round(10000 * failed_lines / sum(failed_lines) OVER (PARTITION BY product_category)) / 10000 AS failure_share
FROM causes
