SELECT
    table_name,
    total_rows AS rows_before,
    total_rows AS rows_after,
    0::BIGINT AS inserted_rows,
    0::BIGINT AS updated_rows
FROM fact_sizes
