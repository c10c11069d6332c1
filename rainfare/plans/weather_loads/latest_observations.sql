SELECT row_number() OVER (ORDER BY weather_id DESC)::INT AS row_rank,
       weather_id, recorded_at, temperature, weather_category, pickup_hour
FROM stored_weather
QUALIFY row_rank <= 10
