SELECT local_hour, coalesce(trips, 0) AS nb_trips, coalesce(readings, 0) AS nb_observations,
       avg_duration, avg_temperature, max_wind_speed
FROM (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS local_hour, count(*) AS trips,
           avg(trip_duration_minutes) AS avg_duration
    FROM valid_trips GROUP BY ALL
)
FULL JOIN (
    SELECT date_trunc('hour', local_time) AS local_hour, count(*) AS readings,
           avg(temperature) AS avg_temperature, max(wind_speed) AS max_wind_speed
    FROM observations WHERE local_time IS NOT NULL GROUP BY ALL
) USING (local_hour)
