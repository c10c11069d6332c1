SELECT grid.*,
       count(*) FILTER (day_of_week = 1) AS sunday, count(*) FILTER (day_of_week = 2) AS monday,
       count(*) FILTER (day_of_week = 3) AS tuesday, count(*) FILTER (day_of_week = 4) AS wednesday,
       count(*) FILTER (day_of_week = 5) AS thursday, count(*) FILTER (day_of_week = 6) AS friday,
       count(*) FILTER (day_of_week = 7) AS saturday
FROM (
    SELECT pu_location_id, unnest(range(24))::INT AS pickup_hour
    FROM (SELECT DISTINCT pu_location_id FROM valid_trips)
) AS grid
LEFT JOIN valid_trips AS trip
       ON trip.pu_location_id IS NOT DISTINCT FROM grid.pu_location_id AND trip.pickup_hour = grid.pickup_hour
GROUP BY ALL
