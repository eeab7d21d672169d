SELECT
    customer_code,
    if(is_staged, customer_code, customer_name) AS customer_name,
    customer_segment,
    country,
    region,
    customer_id IS NULL AS is_new
FROM dim_customer FULL JOIN (SELECT DISTINCT customer_code, true AS is_staged FROM stg_orders) USING (customer_code)
