SELECT 'fact_taxi_trips' AS table_name, count(*) AS row_count, count(*) AS trips_covered,
       NULL::BIGINT AS rows_without_weather
FROM valid_trips
UNION ALL
SELECT 'dim_weather', count(*), NULL, count(*) - count(weather_category) FROM observations
UNION ALL
SELECT 'trip_enriched', count(*), count(*), count(*) - count(weather_category) FROM enriched_trips
UNION ALL
SELECT 'trip_summary_per_hour', count(*), coalesce(sum(trips), 0)::BIGINT, count(*) - count(weather_category)
FROM (SELECT pickup_hour, weather_category, count(*) AS trips FROM enriched_trips GROUP BY ALL)
UNION ALL
SELECT 'high_value_customers', count(*), coalesce(sum(total_trips), 0)::BIGINT, NULL FROM valuable_zones
