SELECT weather_category,
       round(avg(tip_percentage)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tip_pct,
       round(avg(tip_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tip_amount,
       round(avg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_total,
       count(*) AS nb_trips,
       row_number() OVER (ORDER BY avg_tip_pct DESC, weather_category)::INT AS row_rank
FROM valid_trips JOIN slots USING (pickup_hour, day_of_week)
WHERE tip_percentage BETWEEN 0 AND 100
GROUP BY weather_category
