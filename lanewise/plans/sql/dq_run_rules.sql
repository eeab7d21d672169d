SELECT rule_id, count(c.rule_id) AS checked_rows, count(*) FILTER (is_broken) AS violations
FROM unnest(['DQ_ORD_001', 'DQ_ORD_002', 'DQ_PRM_001', 'DQ_SHP_001', 'DQ_EVT_001', 'DQ_EVT_002']) AS rules(rule_id)
LEFT JOIN rule_checks c USING (rule_id)
GROUP BY rule_id
