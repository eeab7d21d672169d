WITH sent AS (
    SELECT feed, run_date, count(*) AS row_count FROM judged_rows WHERE run_date IN (FROM calendar) GROUP BY ALL
), expected AS (
    SELECT feed, unnest((SELECT generate_series(min(run_date), max(run_date), INTERVAL 1 DAY) FROM sent))::DATE AS day
    FROM feeds
), volumes AS (
    SELECT
        'stg_' || e.feed AS table_name,
        e.day AS run_date,
        coalesce(s.row_count, 0) AS staged_rows,
        CASE WHEN e.day - (SELECT min(day) FROM expected) >= 7 THEN (
            SELECT coalesce(sum(row_count), 0) FROM sent w WHERE w.feed = e.feed AND e.day - w.run_date BETWEEN 1 AND 7
        )::BIGINT END AS previous_week_rows
    FROM expected e LEFT JOIN sent s ON s.feed = e.feed AND s.run_date = e.day
)
SELECT
    *,
    CASE WHEN staged_rows = 0 THEN 'missing' WHEN 14 * staged_rows < previous_week_rows THEN 'low' ELSE 'ok' END
        AS status
FROM volumes
