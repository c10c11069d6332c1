SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS nb_trips,
       sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum, issue = 'second' AS replaced
FROM valid_trips_after_reissue
GROUP BY ALL
