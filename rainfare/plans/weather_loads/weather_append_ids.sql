SELECT weather_id, NULL AS object_path, recorded_at, temperature, weather_category
FROM stored_weather
UNION ALL
SELECT (SELECT coalesce(max(weather_id), 0) FROM stored_weather) + row_number() OVER (ORDER BY arrived_at, object_path),
       object_path, recorded_at, temperature, weather_category
FROM observations
