SELECT distance_bucket,
       round(avg(tip_percentage)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tip_pct,
       round(avg(tip_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tip_amount,
       count(*) AS nb_trips
FROM valid_trips
WHERE tip_percentage BETWEEN 0 AND 100
GROUP BY ALL
