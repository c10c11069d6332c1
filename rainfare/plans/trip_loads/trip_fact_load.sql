SELECT vendorid AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       ratecodeid AS rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, cbd_congestion_fee, trip_duration_minutes, distance_bucket, payment_label,
       tip_percentage, pickup_hour, day_of_week AS pickup_day_of_week,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS ingested_at
FROM valid_trips
