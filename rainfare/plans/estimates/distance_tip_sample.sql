SELECT tpep_pickup_datetime, trip_distance, tip_percentage
FROM distance_tip_points
ORDER BY ALL
LIMIT 50000
