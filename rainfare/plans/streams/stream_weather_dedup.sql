SELECT DISTINCT object_path, city, recorded_at, temperature, weather_category
FROM observations
