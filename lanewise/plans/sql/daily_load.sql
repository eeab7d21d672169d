SELECT
    table_name,
    run_date,
    coalesce(inserted_rows, 0) AS inserted_rows,
    coalesce(updated_rows, 0) AS updated_rows,
    coalesce(unchanged_rows, 0) AS unchanged_rows,
    coalesce(rejected_rows, 0) AS rejected_rows,
    total_rows
FROM (SELECT *, (SELECT max(run_date) FROM load_counts) AS run_date FROM fact_sizes)
LEFT JOIN load_counts USING (table_name, run_date)
