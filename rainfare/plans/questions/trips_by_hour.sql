SELECT pickup_hour, count(*) AS nb_trips, row_number() OVER (ORDER BY count(*) DESC, pickup_hour) = 1 AS is_peak
FROM valid_trips
GROUP BY pickup_hour
