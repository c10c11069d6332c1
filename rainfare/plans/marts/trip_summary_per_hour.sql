SELECT pickup_hour, weather_category, count(*) AS total_trips,
       avg(COLUMNS(* EXCLUDE (pickup_hour, weather_category))) AS "avg_\0"
FROM (
    SELECT pickup_hour, weather_category, trip_distance, trip_duration_minutes, fare_amount, tip_amount,
           tip_percentage, total_amount, temperature, humidity, wind_speed
    FROM enriched_trips
)
GROUP BY ALL
