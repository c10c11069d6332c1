WITH survivors AS (
    SELECT source_month, count(*) AS valid_rows,
           count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') < source_month) AS earlier_pickups,
           count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') > source_month) AS later_pickups,
           count(*) FILTER (payment_label IS NULL) AS unlabelled_payments,
           count(*) FILTER (pulocationid IS NULL OR dolocationid IS NULL) AS missing_zones,
           count(*) FILTER (coalesce(passenger_count, 0) = 0) AS missing_passengers,
           count(*) FILTER (coalesce(tip_amount, -1) NOT BETWEEN 0 AND fare_amount) AS odd_tips
    FROM valid_trips
    GROUP BY source_month
)
SELECT source_month, raw_rows, coalesce(valid_rows, 0) AS valid_rows,
       coalesce(valid_rows, 0) / raw_rows AS valid_share,
       coalesce(COLUMNS(survivors.* EXCLUDE (source_month, valid_rows)), 0)
FROM (SELECT source_month, count(*) AS raw_rows FROM taxi_trips GROUP BY ALL)
LEFT JOIN survivors USING (source_month)
