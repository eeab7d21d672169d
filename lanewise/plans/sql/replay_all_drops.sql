SELECT run_date, table_name, inserted_rows, updated_rows, unchanged_rows, rejected_rows FROM load_counts
