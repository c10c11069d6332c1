SELECT source_month, vendorid AS vendor_id, tpep_pickup_datetime, pulocationid AS pu_location_id,
       passenger_count::DOUBLE AS passenger_count, ratecodeid::DOUBLE AS rate_code_id,
       TRY_CAST(payment_type AS INT) AS payment_type, fare_amount, total_amount, cbd_congestion_fee
FROM (
    SELECT *, 0::DOUBLE AS cbd_congestion_fee FROM legacy_trips
    UNION ALL BY NAME
    SELECT * FROM taxi_trips
)
WHERE fare_amount > 0
  AND trip_distance > 0
  AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 1 AND 300 * 60 - 1
