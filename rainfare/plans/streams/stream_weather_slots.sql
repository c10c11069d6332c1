SELECT pickup_hour, day_of_week, count(*) AS nb_observations, max(recorded_at) AS last_recorded_at,
       avg(temperature) AS temperature, avg(wind_speed) AS wind_speed, max(weather_category) AS weather_category
FROM observations
WHERE recorded_at IS NOT NULL
GROUP BY ALL
