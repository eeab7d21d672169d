SELECT run_date, inserted_rows AS appended_rows, unchanged_rows AS duplicate_rows, rejected_rows
FROM load_counts
WHERE table_name = 'fact_tracking_events'
