SELECT pickup_hour, count(*) AS nb_trips, round(favg(temperature)::DECIMAL(38, 9), 1)::DOUBLE AS avg_temp_c,
       row_number() OVER (ORDER BY count(*) DESC, pickup_hour)::INT AS row_rank
FROM valid_trips JOIN observations USING (pickup_hour, day_of_week)
GROUP BY pickup_hour
QUALIFY row_rank <= 10
