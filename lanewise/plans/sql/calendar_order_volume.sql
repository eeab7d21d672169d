SELECT
    strftime(day, '%Y%m%d')::INT AS date_id,
    day AS calendar_date,
    year(day)::INT AS year,
    month(day)::INT AS month,
    monthname(day) AS month_name,
    week(day)::INT AS week_of_year,
    dayofmonth(day)::INT AS day_of_month,
    isodow(day)::INT AS day_of_week,
    isodow(day) > 5 AS is_weekend,
    (SELECT count(*) FROM latest_orders WHERE order_created_at::DATE = day) AS orders_created
FROM calendar
