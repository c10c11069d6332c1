SELECT city, recorded_at, object_path, temperature, wind_speed, weather_category
FROM observations
WHERE city IS NOT NULL AND recorded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY recorded_at DESC, object_path DESC) = 1
