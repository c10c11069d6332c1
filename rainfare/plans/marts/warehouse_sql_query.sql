SELECT day_of_week AS pickup_day_of_week, payment_label, count(*) AS nb_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY day_of_week) AS weekday_share,
       avg(total_amount) AS avg_total
FROM valid_trips
GROUP BY day_of_week, payment_label
