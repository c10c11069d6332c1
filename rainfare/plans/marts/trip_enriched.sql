SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, distance_bucket,
       trip_duration_minutes, pickup_hour, day_of_week AS pickup_day_of_week, pu_location_id, do_location_id,
       fare_amount, tip_amount, tip_percentage, total_amount, payment_label,
       temperature, feels_like, humidity, wind_speed, weather_main, weather_description, weather_category
FROM enriched_trips
