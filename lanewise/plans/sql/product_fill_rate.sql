WITH lines AS (
    SELECT *, total_shipped_qty IS NULL
        AND (promised_ship_date > (SELECT max(run_date) FROM stg_order_lines)) IS TRUE AS waits
    FROM line_status WHERE ordered_qty > 0 AND line_status != 'CANCELLED'
)
SELECT
    sku,
    product_category,
    count(*) FILTER (NOT waits) AS order_lines,
    sum(is_in_full)::BIGINT AS in_full_lines,
    order_lines - count(total_shipped_qty) AS unshipped_lines,
    count(*) FILTER (waits) AS waiting_lines,
    sum(if(waits, 0, ordered_qty))::BIGINT AS ordered_units,
    sum(if(is_in_full = 1, ordered_qty, greatest(total_shipped_qty, 0)))::BIGINT AS filled_units,
    round(10000 * in_full_lines / nullif(order_lines, 0)) / 10000 AS line_fill_rate,
    round(10000 * filled_units / nullif(ordered_units, 0)) / 10000 AS unit_fill_rate
FROM lines LEFT JOIN dim_product USING (sku)
GROUP BY sku, product_category
