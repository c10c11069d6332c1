WITH daily AS (
    SELECT pu_location_id, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS nb_trips
    FROM valid_trips
    GROUP BY ALL
)
SELECT today.*,
       sum(past.nb_trips) FILTER (today.pickup_date - past.pickup_date < 7)::BIGINT AS trips_7d,
       coalesce(sum(past.nb_trips) FILTER (today.pickup_date - past.pickup_date = 7), 0)::BIGINT AS trips_week_before,
       today.nb_trips / nullif(trips_week_before, 0) AS week_ratio,
       sum(past.nb_trips) FILTER (past.pickup_date >= date_trunc('month', today.pickup_date))::BIGINT AS trips_month_to_date
FROM daily AS today
JOIN daily AS past
  ON past.pu_location_id IS NOT DISTINCT FROM today.pu_location_id
 AND today.pickup_date - past.pickup_date BETWEEN 0 AND 30
GROUP BY 1, 2, 3
