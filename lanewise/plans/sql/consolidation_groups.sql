WITH RECURSIVE on_board AS (
    SELECT DISTINCT shipment_id, order_id FROM stg_shipment_lines
), reachable AS (
    SELECT order_id, order_id AS origin FROM on_board
    UNION
    SELECT other.order_id, origin
    FROM reachable JOIN on_board own USING (order_id) JOIN on_board other ON other.shipment_id = own.shipment_id
    WHERE other.order_id > origin
), members AS (
    SELECT order_id, min(origin) AS group_id FROM reachable GROUP BY ALL
)
SELECT order_id, group_id, group_orders, group_shipments
FROM members
JOIN (
    SELECT group_id, count(DISTINCT order_id) AS group_orders, count(DISTINCT shipment_id) AS group_shipments
    FROM members JOIN on_board USING (order_id) GROUP BY ALL
) USING (group_id)
