SELECT weather_category, count(*) AS nb_hours, sum(demand)::BIGINT AS nb_trips,
       nb_trips / nb_hours AS trips_per_hour, max(demand) AS max_hour_trips
FROM observed_hours
GROUP BY weather_category
