-- The terms that the other statements in this folder are written in.
WITH
calendar AS (SELECT range::DATE AS day FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY)),
feeds AS (
    SELECT unnest(['orders', 'order_lines', 'promises', 'shipments', 'shipment_lines', 'tracking_events']) AS feed
),

-- Each staged record once: an event as it first came, anything else in its latest version.
latest_orders AS (
    FROM stg_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC) = 1
),
latest_lines AS (
    FROM stg_order_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_number ORDER BY run_date DESC) = 1
),
latest_promises AS (
    FROM stg_promises QUALIFY row_number() OVER (PARTITION BY order_id, line_number ORDER BY run_date DESC) = 1
),
latest_shipments AS (
    FROM stg_shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY run_date DESC) = 1
),
latest_legs AS (
    FROM stg_shipment_lines
    QUALIFY row_number() OVER (PARTITION BY shipment_id, order_id, line_number ORDER BY run_date DESC) = 1
),
first_events AS (
    FROM stg_tracking_events
    QUALIFY row_number() OVER (PARTITION BY shipment_id, event_type, event_time ORDER BY run_date) = 1
),
timely_events AS (FROM stg_tracking_events WHERE run_date - event_time::DATE BETWEEN 0 AND 2),
latest_lanes AS (
    SELECT origin_country, origin_city, dest_country, dest_city, origin_region, dest_region, distance_km
    FROM stg_shipments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY origin_country, origin_city, dest_country, dest_city
        ORDER BY run_date DESC, shipment_created_at DESC, shipment_id DESC
    )
),
named_shipments AS (
    SELECT
        s.* EXCLUDE (run_date),
        coalesce(c.carrier_name, s.carrier_code) AS carrier_name,
        c.carrier_type,
        coalesce(w.warehouse_name, s.warehouse_code) AS warehouse_name,
        w.country AS warehouse_country,
        w.region AS warehouse_region,
        w.city AS warehouse_city,
        s.origin_city || ' → ' || s.dest_city AS lane_name
    FROM latest_shipments s
    LEFT JOIN dim_carrier c USING (carrier_code)
    LEFT JOIN dim_warehouse w USING (warehouse_code)
),

-- On time and in full.
arrivals AS (
    SELECT shipment_id, min(event_time) AS delivered_at
    FROM stg_tracking_events WHERE event_type = 'DELIVERED' GROUP BY ALL
),
line_status AS (
    SELECT
        l.* EXCLUDE (run_date),
        p.promised_ship_date,
        p.promised_delivery_date,
        t.total_shipped_qty,
        t.actual_delivery_at,
        (t.actual_delivery_at::DATE - p.promised_delivery_date)::INT AS days_late,
        coalesce(days_late <= 0, false)::INT AS is_on_time,
        coalesce(t.total_shipped_qty >= l.ordered_qty, false)::INT AS is_in_full,
        is_on_time * is_in_full AS is_otif
    FROM latest_lines l
    LEFT JOIN latest_promises p USING (order_id, line_number)
    LEFT JOIN (
        SELECT
            order_id,
            line_number,
            sum(shipped_qty)::BIGINT AS total_shipped_qty,
            min(delivered_at) AS actual_delivery_at
        FROM latest_legs LEFT JOIN arrivals USING (shipment_id) GROUP BY ALL
    ) t USING (order_id, line_number)
),
due_lines AS (FROM line_status WHERE promised_delivery_date IN (FROM calendar)),
shipped_legs AS (
    FROM line_status JOIN latest_legs USING (order_id, line_number) JOIN named_shipments USING (shipment_id)
),
mart AS (
    SELECT
        l.*,
        g.shipment_id,
        g.shipped_qty,
        s.* EXCLUDE (shipment_id),
        o.customer_code,
        coalesce(c.customer_name, o.customer_code) AS customer_name,
        c.customer_segment,
        c.country AS customer_country,
        c.region AS customer_region,
        v.service_level_code,
        v.service_level_name,
        v.promised_days AS service_level_days,
        (l.actual_delivery_at::DATE - s.actual_ship_at::DATE)::INT AS transit_days
    FROM line_status l
    JOIN latest_orders o USING (order_id)
    JOIN dim_service_level v USING (service_level_code)
    LEFT JOIN dim_customer c USING (customer_code)
    LEFT JOIN latest_legs g USING (order_id, line_number)
    LEFT JOIN named_shipments s USING (shipment_id)
    WHERE year(l.order_line_created_at) BETWEEN 2024 AND 2026
),
due_mart AS (
    SELECT
        *,
        year(promised_delivery_date)::INT AS year,
        month(promised_delivery_date)::INT AS month,
        monthname(promised_delivery_date) AS month_name,
        week(promised_delivery_date)::INT AS week_of_year
    FROM mart WHERE promised_delivery_date IN (FROM calendar)
),

-- Each feed's distinct rows, with the reason why the load rejects them, if it does.
judged_orders AS (
    SELECT DISTINCT *, CASE
        WHEN year(order_created_at) NOT BETWEEN 2024 AND 2026 THEN 'outside_calendar'
        WHEN service_level_code NOT IN (SELECT service_level_code FROM dim_service_level) THEN 'unknown_service_level'
    END AS reason
    FROM stg_orders
),
judged_lines AS (
    SELECT DISTINCT *, CASE
        WHEN year(order_line_created_at) NOT BETWEEN 2024 AND 2026 THEN 'outside_calendar'
        WHEN NOT EXISTS (
            FROM judged_orders o WHERE o.reason IS NULL AND o.order_id = r.order_id AND o.run_date <= r.run_date
        ) THEN 'missing_parent'
    END AS reason
    FROM stg_order_lines r
),
judged_shipments AS (
    SELECT DISTINCT *, if(year(shipment_created_at) BETWEEN 2024 AND 2026, NULL, 'outside_calendar') AS reason
    FROM stg_shipments
),
known_lines AS (
    SELECT order_id, line_number, min(run_date) AS line_since FROM judged_lines WHERE reason IS NULL GROUP BY ALL
),
known_shipments AS (
    SELECT shipment_id, min(run_date) AS shipment_since FROM judged_shipments WHERE reason IS NULL GROUP BY ALL
),
judged_promises AS (
    SELECT DISTINCT r.*, CASE
        WHEN year(promised_ship_date) NOT BETWEEN 2024 AND 2026 THEN 'outside_calendar'
        WHEN year(promised_delivery_date) NOT BETWEEN 2024 AND 2026 THEN 'outside_calendar'
        WHEN (line_since <= run_date) IS NOT TRUE THEN 'missing_parent'
    END AS reason
    FROM stg_promises r LEFT JOIN known_lines USING (order_id, line_number)
),
judged_legs AS (
    SELECT DISTINCT r.*, if(line_since <= run_date AND shipment_since <= run_date, NULL, 'missing_parent') AS reason
    FROM stg_shipment_lines r
    LEFT JOIN known_lines USING (order_id, line_number)
    LEFT JOIN known_shipments USING (shipment_id)
),
judged_events AS (
    SELECT DISTINCT r.*, CASE
        WHEN run_date - event_time::DATE NOT BETWEEN 0 AND 2 THEN 'outside_window'
        WHEN year(event_time) NOT BETWEEN 2024 AND 2026 THEN 'outside_calendar'
        WHEN (shipment_since <= run_date) IS NOT TRUE THEN 'missing_parent'
    END AS reason
    FROM stg_tracking_events r LEFT JOIN known_shipments USING (shipment_id)
),

-- The rows of all feeds together. "content" is what an update would change.
judged_rows AS (
    SELECT 'orders' AS feed, run_date, reason, order_id,
        hash(customer_code, service_level_code, order_created_at, order_status) AS content
    FROM judged_orders
    UNION ALL BY NAME
    SELECT 'order_lines' AS feed, run_date, reason, order_id, line_number,
        hash(sku, ordered_qty, line_status, order_line_created_at) AS content
    FROM judged_lines
    UNION ALL BY NAME
    SELECT 'promises' AS feed, run_date, reason, order_id, line_number,
        hash(promised_ship_date, promised_delivery_date, promise_updated_at) AS content
    FROM judged_promises
    UNION ALL BY NAME
    SELECT 'shipments' AS feed, run_date, reason, shipment_id,
        hash(
            carrier_code, warehouse_code, origin_country, origin_city, dest_country, dest_city,
            shipment_created_at, actual_ship_at
        ) AS content
    FROM judged_shipments
    UNION ALL BY NAME
    SELECT 'shipment_lines' AS feed, run_date, reason, shipment_id, order_id, line_number, hash(shipped_qty) AS content
    FROM judged_legs
    UNION ALL BY NAME
    SELECT 'tracking_events' AS feed, run_date, reason, shipment_id, event_type, event_time, hash(0) AS content
    FROM judged_events
),
load_counts AS (
    SELECT
        run_date,
        'fact_' || feed AS table_name,
        count(*) FILTER (reason IS NULL AND previous IS NULL) AS inserted_rows,
        count(*) FILTER (reason IS NULL AND previous != content) AS updated_rows,
        count(*) FILTER (reason IS NULL AND previous = content) AS unchanged_rows,
        count(reason) AS rejected_rows
    FROM (
        SELECT *, lag(content) OVER (
            PARTITION BY feed, reason, order_id, line_number, shipment_id, event_type, event_time ORDER BY run_date
        ) AS previous
        FROM judged_rows
    )
    GROUP BY ALL
),
fact_sizes AS (
    SELECT table_name, coalesce(sum(inserted_rows), 0)::BIGINT AS total_rows
    FROM (SELECT 'fact_' || feed AS table_name FROM feeds) LEFT JOIN load_counts USING (table_name)
    GROUP BY ALL
),

-- What each data-quality rule examines, and whether a row breaks it.
rule_checks AS (
    SELECT 'DQ_ORD_001' AS rule_id, order_id NOT IN (SELECT order_id FROM stg_orders) AS is_broken FROM latest_lines
    UNION ALL
    SELECT 'DQ_ORD_002', ordered_qty < 1 FROM latest_lines
    UNION ALL
    SELECT 'DQ_PRM_001', (promised_ship_date <= promised_delivery_date) IS NOT TRUE FROM line_status
    UNION ALL
    SELECT 'DQ_SHP_001', carrier_code IS NULL OR sku IS NULL
    FROM latest_legs LEFT JOIN latest_shipments USING (shipment_id) LEFT JOIN latest_lines USING (order_id, line_number)
    UNION ALL
    SELECT 'DQ_EVT_001', shipment_created_at > event_time
    FROM first_events LEFT JOIN latest_shipments USING (shipment_id) WHERE event_type = 'DELIVERED'
    UNION ALL
    SELECT 'DQ_EVT_002', count(*) > 1 FROM stg_tracking_events GROUP BY shipment_id, event_type, event_time
)
