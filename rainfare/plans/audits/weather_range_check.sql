WITH readings AS (
    SELECT city,
           unnest(['temperature', 'humidity', 'wind_speed', 'wind_deg']) AS measure,
           unnest([temperature, humidity, wind_speed, wind_deg]) AS reading,
           unnest([temperature BETWEEN -90 AND 60, humidity BETWEEN 0 AND 100,
                   wind_speed BETWEEN 0 AND 115, wind_deg BETWEEN 0 AND 360]) AS plausible
    FROM observations
)
SELECT city, measure, count(*) AS nb_observations, count(*) - count(reading) AS missing,
       count(*) FILTER (NOT plausible) AS implausible,
       avg(reading) AS mean_as_loaded, avg(reading) FILTER (plausible) AS mean_of_plausible
FROM readings
GROUP BY ALL
