-- This runs over the rows that the landing lets through, and "landing" holds the counts of that step.
SELECT
    landing.table_name, landing.run_date, received_rows, copy_rows,
    landing.rejected_rows AS refused_rows,
    coalesce(sum(c.rejected_rows) FILTER (c.run_date = landing.run_date), 0)::BIGINT AS rejected_rows,
    coalesce(sum(inserted_rows + updated_rows + unchanged_rows) FILTER (c.run_date = landing.run_date), 0)::BIGINT
        AS accepted_rows,
    coalesce(sum(inserted_rows), 0)::BIGINT AS fact_rows
FROM landing
LEFT JOIN load_counts c
    ON c.table_name = replace(landing.table_name, 'stg_', 'fact_') AND c.run_date <= landing.run_date
GROUP BY ALL
