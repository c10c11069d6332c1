WITH months AS (
    SELECT strftime(month, '%Y-%m') AS period
    FROM generate_series(DATE '2025-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS calendar(month)
),
totals AS (
    SELECT issue, source_month AS period, count(*) AS nb_rows, sum(round(total_amount * 100)::BIGINT) AS cents
    FROM every_issue
    GROUP BY ALL
)
SELECT period,
       CASE WHEN served.nb_rows IS NULL THEN 'failed' ELSE 'success' END AS status,
       coalesce(landed.nb_rows, 0) AS rows_before,
       coalesce(served.nb_rows, landed.nb_rows, 0) AS rows_after,
       coalesce(CASE status WHEN 'success' THEN served.cents ELSE landed.cents END, 0)::BIGINT AS total_cents_after
FROM months
LEFT JOIN (FROM totals WHERE issue = 'first') AS landed USING (period)
LEFT JOIN (FROM totals WHERE issue = 'second') AS served USING (period)
