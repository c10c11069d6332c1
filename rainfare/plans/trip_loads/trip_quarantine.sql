SELECT source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, trip_distance,
       fare_amount,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
            WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
            WHEN coalesce(fare_amount, 0) <= 0 THEN 'bad_fare'
            WHEN coalesce(trip_distance, 0) <= 0 THEN 'bad_distance'
            WHEN seconds <= 0 THEN 'too_short'
            WHEN seconds >= 300 * 60 THEN 'too_long' END AS reason
FROM every_issue
WHERE issue = 'first' AND reason IS NOT NULL
