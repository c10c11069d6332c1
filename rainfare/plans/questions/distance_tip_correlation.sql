SELECT count(*) AS nb_trips,
       CASE WHEN count(DISTINCT trip_distance) > 1 AND count(DISTINCT tip_percentage) > 1
            THEN round(corr(trip_distance, tip_percentage), 4) END AS correlation
FROM distance_tip_points
