WITH categories AS (
    SELECT weather_category, count(*) AS trips, avg(tip_percentage) AS mean, var_samp(tip_percentage) AS variance
    FROM enriched_trips
    WHERE tip_percentage BETWEEN 0 AND 100
    GROUP BY ALL
    HAVING trips >= 2
)
SELECT a.weather_category AS category_a, b.weather_category AS category_b, a.trips AS trips_a, b.trips AS trips_b,
       a.mean - b.mean AS mean_difference, sqrt(a.variance / a.trips + b.variance / b.trips) AS std_error,
       abs(mean_difference) > 1.96 * std_error AS significant
FROM categories AS a JOIN categories AS b ON a.weather_category < b.weather_category
