WITH all_weather AS (
    SELECT pickup_hour, day_of_week, weather_category, temperature, humidity, wind_speed FROM stored_weather
    UNION ALL
    SELECT pickup_hour, day_of_week, weather_category, temp_c, humidity, wind_ms
    FROM good_answers
    QUALIFY attempt = min(attempt) OVER (PARTITION BY city, collected_at)
),
typical AS (
    SELECT pickup_hour, day_of_week, max(weather_category) AS weather_category,
           avg(COLUMNS(['temperature', 'humidity', 'wind_speed']))
    FROM all_weather
    GROUP BY pickup_hour, day_of_week
)
SELECT pickup_hour, weather_category, count(*) AS total_trips,
       avg(COLUMNS(* EXCLUDE (pickup_hour, weather_category))) AS "avg_\0"
FROM (
    SELECT pickup_hour, weather_category, trip_distance, trip_duration_minutes, fare_amount, tip_amount,
           tip_percentage, total_amount, temperature, humidity, wind_speed
    FROM valid_trips LEFT JOIN typical USING (pickup_hour, day_of_week)
)
GROUP BY ALL
