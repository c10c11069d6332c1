SELECT pu_location_id, tpep_pickup_datetime, pickup_hour, total_amount, tip_percentage,
       total_trips AS zone_trips, avg_tip_percentage AS zone_avg_tip_percentage
FROM valid_trips JOIN valuable_zones USING (pu_location_id)
