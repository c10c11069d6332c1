SELECT lower(trim(city, ' ')) AS city, utc_time::DATE AS weather_date, count(*) AS nb_readings,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c) AS avg_temp_c, max(wind_ms) AS max_wind_ms
FROM good_answers
GROUP BY 1, 2
