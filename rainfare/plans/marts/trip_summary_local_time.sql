WITH local_slots AS (
    SELECT hour(local_time)::INT AS pickup_hour, dayofweek(local_time)::INT + 1 AS day_of_week,
           max(weather_category) AS weather_category, avg(temperature) AS temperature
    FROM observations
    GROUP BY 1, 2
)
SELECT pickup_hour, weather_category, count(*) AS total_trips,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes, avg(temperature) AS avg_temperature
FROM valid_trips LEFT JOIN local_slots USING (pickup_hour, day_of_week)
GROUP BY ALL
