SELECT city, collected_at AS recorded_at, attempt, temperature, humidity, wind_speed, weather_category,
       pickup_hour, day_of_week
FROM good_answers
