WITH wet AS (
    SELECT *, utc_time >= lag(utc_time) OVER (PARTITION BY city ORDER BY utc_time) + INTERVAL 2 HOUR AS after_gap
    FROM observations
    WHERE city IS NOT NULL AND recorded_at IS NOT NULL AND weather_category IN ('Rainy', 'Stormy')
)
SELECT city, min(recorded_at) AS spell_start, max(recorded_at) AS spell_end, count(*) AS nb_observations,
       max(wind_speed) AS max_wind_speed, bool_or(weather_category = 'Stormy') AS stormy
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY city ORDER BY utc_time) AS spell FROM wet)
GROUP BY city, spell
