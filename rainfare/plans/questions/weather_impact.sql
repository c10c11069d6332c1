SELECT weather_category, count(*) AS nb_trips,
       round(favg(wind_speed)::DECIMAL(38, 9), 2)::DOUBLE AS avg_wind_speed,
       round(favg(trip_duration_minutes)::DECIMAL(38, 9), 2)::DOUBLE AS avg_duration,
       round(favg(tip_percentage)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tip_pct,
       row_number() OVER (ORDER BY count(*) DESC, weather_category)::INT AS row_rank
FROM valid_trips JOIN observations USING (pickup_hour, day_of_week)
GROUP BY weather_category
