SELECT source_month, count(seconds) AS rows_loaded, raw_rows - count(seconds) AS rows_rejected,
       coalesce(sum(seconds), 0)::BIGINT AS total_seconds,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM (SELECT source_month, count(*) AS raw_rows FROM taxi_trips GROUP BY ALL)
LEFT JOIN valid_trips USING (source_month)
GROUP BY source_month, raw_rows
