WITH winners AS (
    SELECT * FROM observations
    WHERE recorded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recorded_at ORDER BY object_path DESC) = 1
)
SELECT s.weather_id AS stored_id, recorded_at,
       CASE WHEN s.weather_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action,
       w.temperature, w.wind_speed, w.weather_category
FROM winners AS w LEFT JOIN stored_weather AS s USING (recorded_at)
UNION ALL
SELECT weather_id, recorded_at, 'kept', temperature, wind_speed, weather_category
FROM stored_weather ANTI JOIN winners USING (recorded_at)
