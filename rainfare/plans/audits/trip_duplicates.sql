SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount,
       copies, nb_months, first_month, last_month
FROM (
    SELECT * EXCLUDE (source_month), count(*) AS copies, count(DISTINCT source_month) AS nb_months,
           min(source_month) AS first_month, max(source_month) AS last_month
    FROM taxi_trips
    GROUP BY ALL
)
WHERE copies > 1
