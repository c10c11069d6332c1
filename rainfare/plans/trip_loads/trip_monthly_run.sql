SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS nb_trips,
       sum(seconds)::BIGINT AS total_seconds, sum(total_amount) AS total_spent
FROM valid_trips
WHERE source_month = '2025-01'
GROUP BY ALL
