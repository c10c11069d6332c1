SELECT pu_location_id,
       row_number() OVER (PARTITION BY pu_location_id ORDER BY count(*) DESC, do_location_id)::INT AS row_rank,
       do_location_id, count(*) AS nb_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pu_location_id) AS zone_share,
       median(trip_duration_minutes) AS median_minutes, avg(total_amount) AS avg_ticket
FROM route_trips
GROUP BY pu_location_id, do_location_id
QUALIFY row_rank <= 3
