SELECT trip.weather_category AS slot_category, actual.weather_category AS observed_category, count(*) AS nb_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY trip.weather_category) AS slot_category_share
FROM enriched_trips AS trip
JOIN observed_hours AS actual ON actual.local_hour = date_trunc('hour', trip.tpep_pickup_datetime)
GROUP BY 1, 2
