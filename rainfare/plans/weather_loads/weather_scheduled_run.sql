SELECT city, collected_at AS recorded_at, temp_c AS temperature, humidity, wind_ms AS wind_speed, weather_main,
       pickup_hour, day_of_week
FROM good_answers
QUALIFY attempt = min(attempt) OVER (PARTITION BY city, collected_at)
