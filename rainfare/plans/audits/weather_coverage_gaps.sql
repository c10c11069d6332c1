WITH covered AS (
    SELECT DISTINCT city, epoch(date_trunc('hour', utc_time))::BIGINT // 3600 AS hour_number
    FROM observations
    WHERE city IS NOT NULL AND recorded_at IS NOT NULL
)
SELECT city, to_timestamp((hour_number + 1) * 3600) AS gap_start, to_timestamp(next_hour * 3600) AS gap_end,
       next_hour - hour_number - 1 AS missing_hours
FROM (SELECT *, lead(hour_number) OVER (PARTITION BY city ORDER BY hour_number) AS next_hour FROM covered)
WHERE missing_hours > 0
