SELECT first_id AS weather_id, recorded_at, temperature, weather_category, copies, last_weather_id
FROM (
    SELECT * EXCLUDE (weather_id, ingested_at), min(weather_id) AS first_id, count(*) AS copies,
           max(weather_id) AS last_weather_id
    FROM stored_weather
    GROUP BY ALL
)
