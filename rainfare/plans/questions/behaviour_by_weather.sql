WITH hours AS (
    SELECT weather_category, pickup_hour, count(*) AS trips, avg(trip_duration_minutes) AS duration,
           avg(tip_percentage) AS tip, avg(total_amount) AS ticket
    FROM enriched_trips
    WHERE weather_category IS NOT NULL
    GROUP BY ALL
)
SELECT weather_category, sum(trips)::BIGINT AS total_trips,
       round(avg(duration)::DECIMAL(38, 9), 2)::DOUBLE AS avg_duration,
       round(avg(tip)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tip_pct,
       round(avg(ticket)::DECIMAL(38, 9), 2)::DOUBLE AS avg_fare,
       row_number() OVER (ORDER BY sum(trips) DESC, weather_category)::INT AS row_rank
FROM hours
GROUP BY weather_category
