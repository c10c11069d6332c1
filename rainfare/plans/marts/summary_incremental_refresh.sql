SELECT pickup_hour, weather_category, count(*) AS total_trips,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes,
       avg(tip_percentage) AS avg_tip_percentage, avg(total_amount) AS avg_total_amount
FROM valid_trips_after_reissue LEFT JOIN slots USING (pickup_hour, day_of_week)
GROUP BY ALL
