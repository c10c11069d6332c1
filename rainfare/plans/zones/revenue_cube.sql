SELECT grouping(pickup_month, payment_label, distance_bucket)::INT AS rolled_up,
       pickup_month, payment_label, distance_bucket, count(*) AS nb_trips, sum(total_amount) AS total_spent,
       sum(tip_amount) AS total_tips, count(DISTINCT pu_location_id) AS nb_zones
FROM (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM valid_trips)
GROUP BY CUBE (pickup_month, payment_label, distance_bucket)
HAVING nb_trips > 0
