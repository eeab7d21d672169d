SELECT issue_type, count(*) FILTER (is_broken) AS issue_count, severity
FROM (
    VALUES
        ('Missing Promise', 'High', 'DQ_PRM_001'),
        ('Missing Delivery Event', 'Medium', 'undelivered'),
        ('Invalid Order Qty', 'High', 'DQ_ORD_002'),
        ('Orphaned Order Line', 'Critical', 'DQ_ORD_001'),
        ('Delivered Before Shipped', 'Critical', 'DQ_EVT_001'),
        ('Duplicate Tracking Event', 'Low', 'DQ_EVT_002')
) AS issues(issue_type, severity, rule_id)
LEFT JOIN (FROM rule_checks UNION ALL SELECT 'undelivered', actual_delivery_at IS NULL FROM line_status) USING (rule_id)
GROUP BY ALL
