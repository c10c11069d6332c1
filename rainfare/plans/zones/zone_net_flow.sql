SELECT location_id, hour_of_day, coalesce(leaving, 0) AS departures, coalesce(entering, 0) AS arrivals,
       arrivals - departures AS net_flow,
       sum(net_flow) OVER (PARTITION BY location_id ORDER BY hour_of_day)::BIGINT AS running_net
FROM (
    SELECT pu_location_id AS location_id, pickup_hour AS hour_of_day, count(*) AS leaving
    FROM route_trips GROUP BY ALL
)
FULL JOIN (
    SELECT do_location_id AS location_id, hour(tpep_dropoff_datetime)::INT AS hour_of_day, count(*) AS entering
    FROM route_trips GROUP BY ALL
) USING (location_id, hour_of_day)
