SELECT sku, if(is_staged, sku, product_name) AS product_name, product_category, uom, product_id IS NULL AS is_new
FROM dim_product FULL JOIN (SELECT DISTINCT sku, true AS is_staged FROM stg_order_lines) USING (sku)
