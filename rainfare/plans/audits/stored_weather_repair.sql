SELECT *
FROM (
    SELECT weather_id,
           CASE WHEN lower(weather_main) = 'clear' THEN 'Clear'
                WHEN lower(weather_main) IN ('rain', 'drizzle') THEN 'Rainy'
                WHEN lower(weather_main) IN ('thunderstorm', 'snow') THEN 'Stormy'
                ELSE 'Other' END AS weather_category,
           hour(make_timestamp(epoch_us(recorded_at)))::INT AS pickup_hour,
           dayofweek(make_timestamp(epoch_us(recorded_at)))::INT + 1 AS day_of_week,
           s.weather_category AS old_category, s.pickup_hour AS old_hour, s.day_of_week AS old_day_of_week
    FROM stored_weather AS s
)
WHERE (weather_category, pickup_hour, day_of_week) IS DISTINCT FROM (old_category, old_hour, old_day_of_week)
