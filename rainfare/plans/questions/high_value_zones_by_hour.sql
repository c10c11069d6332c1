SELECT pickup_hour, count(DISTINCT pu_location_id) AS nb_zones_hv,
       round(avg(avg_tip_percentage)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tip_pct
FROM valid_trips JOIN valuable_zones USING (pu_location_id)
GROUP BY ALL
