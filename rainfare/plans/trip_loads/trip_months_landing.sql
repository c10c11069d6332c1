WITH months AS (
    SELECT strftime(month, '%Y-%m') AS period,
           strftime(month, 'trips/%Y/%m/tripdata_%Y-%m.parquet') AS object_path,
           (SELECT count(*) FROM taxi_trips WHERE source_month = strftime(month, '%Y-%m')) AS published
    FROM generate_series(DATE '2025-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS calendar(month)
),
judged AS (
    SELECT *,
           CASE WHEN object_path IN (SELECT object_path FROM landed_files) THEN 'skipped'
                WHEN published = 0 THEN 'failed'
                ELSE 'success' END AS status
    FROM months
)
SELECT period, object_path, status,
       CASE WHEN status = 'success' THEN published ELSE 0 END AS rows_landed,
       count(*) OVER (PARTITION BY status) AS months_with_status
FROM judged
