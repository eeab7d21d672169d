SELECT table_name, total_rows, 1::BIGINT AS failed_runs, 1::BIGINT AS successful_runs FROM fact_sizes
