SELECT object_path, recorded_at, temperature, feels_like, humidity, wind_speed, wind_deg, weather_main,
       weather_description, weather_category, pickup_hour, day_of_week, recorded_at AS ingested_at
FROM observations
