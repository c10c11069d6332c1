SELECT trip.weather_category AS aligned_category, next_day.weather_category AS shifted_category,
       count(*) AS nb_trips, count(*) / sum(count(*)) OVER () AS trip_share
FROM enriched_trips AS trip
LEFT JOIN slots AS next_day
       ON next_day.pickup_hour = trip.pickup_hour AND next_day.day_of_week = trip.day_of_week + 1
GROUP BY 1, 2
