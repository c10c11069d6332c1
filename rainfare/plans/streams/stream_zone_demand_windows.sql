SELECT window_start, pu_location_id, count(*) AS nb_trips, sum(fare_amount) AS fare_sum
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, tpep_pickup_datetime) - to_minutes(unnest([0, 30])) AS window_start
    FROM valid_trips
)
GROUP BY ALL
